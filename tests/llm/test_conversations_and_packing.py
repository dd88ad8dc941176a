"""Prefix trie, conversation repair and packing against brute force, on small made-up chats and texts."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm import conversation_repair as cr
from roadflow.llm import conversation_trie as trie
from roadflow.llm import packing

TURNS = "conv_id long, turn int, role string, text string, node string, place int"


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up chats: shared openings, copies, a long one, turns without number, role or text, and a repeated row."""
    rng, rows = random.Random(4), []
    for conv_id in range(40):
        rows += [(conv_id, turn, ("user", "assistant")[turn % 2], rng.choice(["Yes.", "No", "Ä?", "  "]), "x", 1)
                 for turn in range(rng.randint(1, 6))]
    rows += [(100 + i, turn, "user", f"Turn {turn}.", "x", 1) for i in range(9) for turn in range(3)]
    rows += [(200, turn, "assistant", "same", None, None) for turn in range(700)]
    rows += [(7, None, None, None, None, None), (8, 0, "system", "Be kind.", "", 0), (8, 0, "system", "Be kind.", "", 0),
             (None, 1, "user", "lost", "", 0)]
    return spark.createDataFrame(rows, TURNS).repartition(5)


def ordered(chats):
    held = defaultdict(list)
    for r in chats.collect():
        held[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in held.items()}


@pytest.mark.parametrize("turns_per_shard", [8, 65_536])
def test_prefix_trie(chats, spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(trie.Shard, "full", lambda self: self.size >= turns_per_shard)
    held = {c: turns for c, turns in ordered(chats).items() if c is not None} | {999: []}
    members = defaultdict(list)
    for conv_id in sorted(held):
        for depth in range(len(held[conv_id]) + 1):
            members[tuple(held[conv_id][:depth])].append(conv_id)
    sums = defaultdict(lambda: [0, 0, 0])       # children, leaves, saved
    for node in sorted(members, key=len, reverse=True):
        own = sums[node]
        own[1] += own[0] == 0
        own[2] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            sums[node[:-1]] = [a + b for a, b in zip(sums[node[:-1]], (1, own[1], own[2]))]
    want = [(ids[0], len(n), members[n[:-1]][0] if n else None, len(ids), *sums[n],
             [i for i in ids if len(held[i]) == len(n)]) for n, ids in members.items()]

    nodes, ends = trie.prefix_trie(chats, spark.createDataFrame([(999,), (7,)], "conv_id long"))
    listed = defaultdict(list)
    for row in ends.collect():
        listed[row.node].append(row.ends)
    got = [(*r[1:], sum(sorted(listed[r.node]), [])) for r in nodes.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_prefix_trie_of_nothing(spark):
    nodes, ends = trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and trie.end_digests(ends).count() == 0


def all_edits(kinds, state=cr.START):
    """Every way to edit the turns, as (cost, letters); at most two turns are inserted in one place."""
    for between, (cost, letters) in cr.inserted(state):
        if not kinds:
            if between == cr.ASSISTANT or (between == cr.START and not letters):
                yield cost, letters
            continue
        initial, fault = "sua?"[kinds[0] // 4], cr.FAULTS[kinds[0] % 4]
        ways = [(2, "D", between)]
        if fault in ("", "truncated"):
            price = 5 if fault else 0
            ways.append((1 + price, "R", cr.ASSISTANT if between == cr.USER else cr.USER))
            if initial in {cr.START: "su", cr.SYSTEM: "u", cr.USER: "a", cr.ASSISTANT: "u"}[between]:
                ways.append((price, "K", {"s": cr.SYSTEM, "u": cr.USER, "a": cr.ASSISTANT}[initial]))
        for more, letter, after in ways:
            for rest, others in all_edits(kinds[1:], after):
                yield cost + more + rest, letters + letter + others


def test_cheapest_edits_are_the_least_of_all():
    rng = random.Random(5)
    for _ in range(300):
        kinds = bytes(rng.choice([0, 4, 8, 12, 4, 8, 3, 7, 11, 5, 10]) for _ in range(rng.randint(0, 4)))
        assert cr.cheapest_edits(kinds) == min(all_edits(kinds))


def test_repaired_conversations_are_sound(chats, spark):
    found = cr.audits(chats)
    held = ordered(chats)
    audits = {r.conv_id: r for r in found.collect()}
    assert set(audits) == set(held)
    assert audits[200].duplicate == 699 and audits[200].gaps == 0 and audits[8].duplicate >= 1
    repaired = defaultdict(list)
    for r in cr.repair(chats, found).orderBy("turn").collect():
        repaired[r.conv_id].append((r.role, r.text))
    for conv_id, turns in held.items():
        after = repaired[conv_id]
        assert after == list(cr.edited(audits[conv_id].audit, iter(turns)))
        roles = [role for role, _ in after if role != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2)
        assert len(turns) == sum(map(audits[conv_id].audit.count, "KRD"))
    assert cr.repair(chats, found, digests=True).count() == len(held)
    nothing = spark.createDataFrame([], TURNS)
    assert cr.audits(nothing).count() == 0 and cr.repair(nothing, cr.audits(nothing)).count() == 0


def test_pack(spark):
    # Invented texts, one of them very long; ids repeat and are missing, columns are named like working columns.
    rng = random.Random(6)
    words = ["river", " stone", " über", " 42", "<|endoftext|>", "\n\n", " ", "!?"]
    texts = [None, "", "a" * 5000, *("".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(120))]
    rows = [(i if i != 4 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, length int, part string").repartition(3)
    packed = packing.pack(docs, capacity=64).toPandas()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t, *_ in [*rows, rows[5]]]
    once = packed.drop_duplicates(["doc_id", "piece"]).sort_values(["doc_id", "piece"])
    got = {k: np.frombuffer(b"".join(g.ids), "<u4").tolist() for k, g in once.groupby("doc_id", dropna=False)}
    assert all(got[i] == want[i] for i in range(len(texts)) if i != 4)
    assert packed.length.sum() == sum(map(len, want)) and packed[packed.piece > 0].length.eq(64).all()
    in_order = packed.sort_values(["sequence_id", "offset"])
    ends = in_order.groupby("sequence_id").length.cumsum()
    assert (ends - in_order.length == in_order.offset).all() and ends.max() <= 64
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 64 + 1
    assert packing.pack(docs.where(F.lit(False))).count() == 0


def test_configurations_beat_best_fit_where_it_wastes_room():
    counts = np.zeros(101, np.int64)
    counts[[36, 33, 31, 50, 17]] = [1000, 900, 1100, 50, 3]
    planned = packing.plan(counts)
    held = sum(number * np.bincount([l for l, times in group for _ in range(times)], minlength=101) for number, group in planned)
    assert (held == counts).all()
    assert sum(n for n, _ in planned) < sum(n for n, _ in packing.best_fit(counts))
