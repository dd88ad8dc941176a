"""The text operators against brute force, round trips and held-out rows, on small made-up texts.

The tables include nulls, empty and blank texts, repeated rows and ids, and columns named like working columns.
"""

import hashlib
import json
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import (bpe, exact_copies, languages, licences, mixture, nearest, personal_data, preferences,
                          repeated_passages, similar_texts)
from roadflow.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, node string, row int"


def invented(seed, words, syllables=("ka", "lo", "mi", "ter", "son", "ve")):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def texts():
    base, passage = invented(1, 120), invented(2, 90)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    far = " ".join(w if i % 9 else "other" for i, w in enumerate(words))
    return [None, "", "  \n", "one", "One", base, base.upper(), near, near, far, invented(3, 50) + " " + passage,
            passage + " " + invented(4, 200), "ÄÖ ß ΑΣ İ <|endoftext|> don't " + invented(5, 20), "x" * 900, "ab " * 700]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "en", "a" if i % 3 else None, "clash", i) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def same(got, want):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_exact_copies(docs, empty):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    out = exact_copies.copy_groups(docs).collect()
    best = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids))
            for t, ids in groups.items()}
    assert len(out) == len(rows) and all((r.keep_id, r.group_size) == best[r.text_sha256] for r in out)
    assert Counter(r.text_sha256 for r in out if r.kept) == dict.fromkeys(best, 1)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.copy_groups(empty).count() == 0


def test_a_full_bloom_filter_changes_nothing(docs):
    want = exact_copies.copy_groups(docs).collect()
    same(exact_copies.copy_groups(docs, max_bits=8).collect(), map(tuple, want))


def test_encoding_equals_the_tokenizer_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    want = []
    for r in docs.collect():
        ids = reference.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id, ids, reference.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in bpe.encode(docs, path).collect()]
    same(got, want)
    assert bpe.encode(empty, path).count() == 0


def test_words_in_use_are_encoded_once_when_memory_is_full(monkeypatch):
    encoder = bpe.TrieEncoder(json.loads(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))))
    for bound in ("MAX_NODES", "MAX_WORDS", "MAX_PAIRS"):
        monkeypatch.setattr(bpe, bound, 2)
    text = "unforeseeably zyxwvuty words, made up or not"
    first, added, add = list(encoder.encode_all([text])), [], encoder.add_word
    monkeypatch.setattr(encoder, "add_word", lambda word: added.append(word) or add(word))
    assert list(encoder.encode_all([text + " zyxwvutz"])) == [first[0] + add("zyxwvutz")]
    assert added == ["zyxwvutz"]


def test_similar_texts(docs, empty):
    rows = docs.collect()
    sets = []
    for r in rows:
        words = re.findall("[^\x20\x09-\x0D]+", lower(r.text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for r, g in zip(rows, group):
        ids.setdefault(g, []).append(r.doc_id)
    want = [(r.doc_id, len(s), min((i for i in ids[g] if i is not None), default=None))
            for r, s, g in zip(rows, sets, group)]
    same(similar_texts.similar_groups(docs).collect(), want)
    kept = similar_texts.drop_similar(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert similar_texts.similar_groups(empty).count() == 0


def test_rows_without_near_copies_are_not_stored(spark):
    rng = np.random.default_rng(5)
    rows = [(i, f"made up text number {i} for the test", rng.bytes(20_000)) for i in range(200)]
    rows.append((200, rows[0][1], rows[0][2]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, image binary")

    def stored():
        root = re.sub("^file:/*", "/", checkpoint_root(spark))
        return {f"{d}/{f}": os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(root) for f in files}

    before = stored()
    kept = similar_texts.drop_similar(docs)
    added = sum(size for path, size in stored().items() if path not in before)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))
    assert added < 1_000_000


def test_groups_are_joined_by_links_of_either_kind(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7)], "node long, component long")
    links = spark.createDataFrame([(1, 2), (2, 4)], "u long, v long")
    more = spark.createDataFrame([(3, 5), (6, 6)], "own long, other long")
    joined = {r.node: r.component for r in similar_texts._joined(groups, links, more).collect()}
    assert joined == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 7}


def test_wanted_texts_are_found_without_a_broadcast_of_ids(spark, capsys):
    texts = spark.range(1000).selectExpr("struct(if(id = 7, null, id) as doc_id) as row", "string(id) as text")
    members = spark.createDataFrame([(3, 30), (None, 70), (5000, 1)], "member long, wanted long")
    out = similar_texts._wanted(texts, members)
    same(out.select("text", "wanted").collect(), [("3", 30), ("7", 70)])
    out.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "member" in plan.split("SortMergeJoin")[1].splitlines()[0]


def test_repeated_passages(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[i:i + 400] for _, t in rows for i in range(len(t) - 399))
    want = []
    for doc_id, t in rows:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 399):
            if starts[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((doc_id, kept, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id, bytes(r.kept), *r[2:]) for r in repeated_passages.remove_repeated(docs).collect()]
    same(got, want)
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_surroundings_are_not_held_in_memory():
    letters = np.random.default_rng(7).integers(97, 123, (800, 8_000), np.uint8)  # made-up texts, 6.4 MB
    batch = pa.record_batch({"text_key": pa.array(range(800), pa.int64()),
                             "data": pa.array([t.tobytes() for t in letters], pa.binary())})
    functions = SimpleNamespace(mapInArrow=lambda run, schema: run)
    rows = size = largest = 0
    tracemalloc.start()
    try:
        for out in repeated_passages._strings(functions)(iter([batch])):
            rows, size, largest = rows + out.num_rows, size + out.nbytes, max(largest, out.nbytes)
        held = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 30_000 and size > 3 * letters.nbytes
    assert largest < letters.nbytes / 4 and held < 3 * letters.nbytes


def test_many_cuts_are_not_broadcast(spark, monkeypatch, capsys):
    passages = [invented(50 + i, 90) for i in range(3)]
    rows = [(i, f" {i} ".join(passages), "en", "a", "x", i) for i in range(2)]  # two texts, three cuts or more in each
    df = spark.createDataFrame(rows, SCHEMA)
    want = repeated_passages.remove_repeated(df).collect()
    assert all(r.n_spans == 3 for r in want)
    monkeypatch.setattr(repeated_passages, "BROADCAST_CUTS", 4)
    out = repeated_passages.remove_repeated(df)
    out.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and not re.search(r"BroadcastHashJoin \[text_key", plan)
    same(out.collect(), map(tuple, want))


def test_languages_on_held_out_texts(spark, empty):
    tongues = {"aa": ("ka", "lo", "mi"), "bb": ("ter", "son", "ve"), "cc": ("ka", "son", "qu")}
    rows = [(i, invented(i, 40, s), lang, "a", "clash", i) for lang, s in tongues.items() for i in range(30)]
    df = spark.createDataFrame([*rows, (99, None, "aa", "a", "x", 0), (98, "12 !", "aa", "a", "x", 0)], SCHEMA)
    samples = languages.learn(df.where("doc_id < 15"))
    out = languages.identify(df.where("doc_id >= 15"), samples).select("row.*", "lang_pred", "score").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in out)
    assert languages.learn(empty) == ()
    assert {r.lang_pred for r in languages.identify(df, ()).collect()} == {"und"}


def test_licences(spark, empty):
    known = {0: "Under the MIT License. cc-by CC BY", 1: "gnu general public\nlicense gnu general public license",
             2: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files (the Software)",
             3: None, 4: "license mit apache", 5: "permission is granted"}
    out = licences.find_licences(spark.createDataFrame([(i, t) for i, t in known.items()], "doc_id long, text string"))
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in out.collect()}
    assert got == {0: (3, 2, 6, "cc-by,mit", "cc-by,mit"), 1: (2, 0, 4, "gpl", "gpl"), 2: (0, None, None, "", "mit"),
                   3: (0, None, None, "", ""), 4: (0, None, None, "", ""), 5: (0, None, None, "", "")}
    assert licences.find_licences(empty).count() == 0


@pytest.mark.parametrize("text, found", [  # made-up addresses and numbers
    ("a@b.c_d@e.f", ["email:a@b.c", "email:_d@e.f"]),
    ("1.2.3.4 256.1.1.1 1.2.3", ["ip:1.2.3.4"]),
    ("card 4111 1111 1111 1111 and 4111 1111 1111 1112", ["card:4111 1111 1111 1111"]),
    ("card 4111 1111 1111 1111.", ["card:4111 1111 1111 1111"]),
    ("call +1 (208) 555-1177 now", ["phone:+1 (208) 555-1177"]),
    ("write to jo (at) example [dot] org", ["email:jo (at) example [dot] org"]),
    ("jo at example dot org, not at home", ["email:jo at example dot org"]),
    ("ivаn@exаmple.com", ["email:ivаn@exаmple.com"]),
    ("plus one two zero eight five five five one one seven seven", ["phone:plus one two zero eight five five five one one seven seven"]),
    ("jo at example dot ru", ["email:jo at example dot ru"]),
    ("ask jo at example.com.", ["email:jo at example.com"]),
    ("jo at Example dot Pl", ["email:jo at Example dot Pl"]),
    ("jo@example dot dev", ["email:jo@example dot dev"]),
    ("jo dot li at mail.example [dot] jp", ["email:jo dot li at mail.example [dot] jp"]),
    ("call +1 two zero eight 555 1177", ["phone:+1 two zero eight 555 1177"]),
    ("plus 1 (208) 555 one one seven seven", ["phone:plus 1 (208) 555 one one seven seven"]),
    ("192 dot 168 dot one dot 1", ["ip:192 dot 168 dot one dot 1"]),
    ("visit us at example.com, stayed at home.Then one of 3 left", []),
    ("look at the dot there", []), ("", [])])
def test_personal_data(text, found):
    assert [f"{personal_data.KINDS[k]}:{text[a:b]}" for a, k, b in personal_data.find_spans(text)[1]] == found


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(200)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (0, rows[0][1])]
    got = nearest.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5)
    good = [(i, np.floor(np.array(v) * 1024).astype(int)) for i, v in rows if i < 900]
    want = []
    for at, (i, q) in enumerate(good):
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for n, (j, v) in enumerate(good) if n != at)[:5]
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    same(got.collect(), want)


def test_vector_searches_spread_over_tasks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(400)], "vec_id long, embedding array<double>")
    ask = F.col("vec_id") % 20 == 0
    want = nearest.top_matches(rows, ask, k=3).collect()
    tasks, search = [], nearest._meetings
    monkeypatch.setattr(nearest, "TREE", 40)
    monkeypatch.setattr(nearest, "QUERIES", 8)

    def watched(found):
        pairs = search(found)
        tasks.extend(r.n for r in pairs.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect())
        return pairs

    monkeypatch.setattr(nearest, "_meetings", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        same(nearest.top_matches(rows, ask, k=3).collect(), map(tuple, want))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(tasks) > 3 and max(tasks) < sum(tasks) / 2


def test_mixture_meets_its_targets(spark, empty):
    rows = [(i, invented(i, 20), "en" if i % 5 else "de", "big" if i % 4 else "small", "x", 0) for i in range(4000)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = mixture.mix(df, {"source": {"big": 0.5, "small": 0.5}}, keep=0.3)
    shares = {r.source: r.n for r in out.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("n")).collect()}
    assert shares["big"] == pytest.approx(shares["small"], rel=0.03)
    assert sum(shares.values()) == pytest.approx(0.3 * 80_000, rel=0.01)
    assert out.where("kept").count() == pytest.approx(1200, rel=0.1)
    assert mixture.mix(empty).count() == 0


def test_mixture_repeats_cells_too_small_for_their_share(spark, empty):
    forms = {"prose": "", "table": " | "}
    sizes = {("big", "en", "prose"): 900, ("big", "de", "prose"): 90, ("big", "en", "table"): 60, ("big", "de", "table"): 6,
             ("small", "en", "prose"): 30, ("small", "de", "prose"): 4, ("small", "en", "table"): 3, ("small", "de", "table"): 1}
    cells = [c for c, n in sizes.items() for _ in range(n)]
    rows = [(i, invented(i, 20) + forms[topic], lang, source, "x", 0) for i, (source, lang, topic) in enumerate(cells)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = mixture.mix(df).cache()
    total = out.agg(F.sum("tokens")).first()[0]
    for dimension in mixture.DIMENSIONS:
        sums = out.groupBy(dimension).agg(F.sum("tokens").alias("n"), F.sum(F.col("tokens") * F.col("expected")).alias("got"))
        sums = sums.collect()
        all_roots = sum(r.n ** 0.5 for r in sums)
        for r in sums:
            assert r.got / (0.5 * total) == pytest.approx(r.n ** 0.5 / all_roots, rel=0.02)
    assert out.agg(F.max("expected")).first()[0] > 1
    assert out.where("abs(copies - expected) >= 1 or kept != (copies > 0)").count() == 0
    taken = mixture.sample(df)
    assert taken.columns == df.columns
    assert Counter(r.doc_id for r in taken.collect()) == {r.doc_id: r.copies for r in out.collect() if r.copies}
    assert mixture.sample(empty).count() == 0


def test_preferences(spark):
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [  # made-up chat turns
        (1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", "bad"), (1, "chosen", 2, "user", None),
        (None, "chosen", None, None, "alone")]
    out = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string"))
    got = [(r.pair_id, r.part, r.turn, r.rendered, r.rendered[r.loss_start:r.loss_end] if r.loss_end else None) for r in out.collect()]
    same(got, [(1, "prompt", 0, "<|user|>\nhi<|end|>\n", None),
               (1, "chosen", 1, "<|assistant|>\ngood<|end|>\n", "good<|end|>"),
               (1, "rejected", 1, "<|assistant|>\nbad<|end|>\n", "bad<|end|>"),
               (1, "chosen", 2, "<|user|>\n<|end|>\n", None), (None, "chosen", None, "<|unknown|>\nalone<|end|>\n", None)])
