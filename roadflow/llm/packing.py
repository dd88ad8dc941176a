"""Packing of tokenised documents into as few training sequences as possible.

Documents become pieces of at most one sequence's length.  Which pieces share a
sequence depends on their lengths alone, so the plan is made from the histogram
of lengths, which has one entry per possible length however many documents there
are.  A *configuration* is a set of lengths that fits into one sequence.  The
linear program "cover all pieces with the fewest configurations" is solved by
multiplicative weights: the weight of a length falls as it is covered, and each
step takes the configuration of greatest weight, found as a knapsack by dynamic
programming.  Its solution is rounded to whole configurations, and the pieces that
this leaves over are placed by best fit.  How much of the solution to keep is
chosen by the number of sequences that results.

Spark tokenises, counts lengths, numbers the pieces of each length and looks up
their places.  A length that many pieces share is numbered in parts.

A null text is empty and gives one piece, the closing token.  Each row of the
input is packed, repeated ones too.  An empty table gives no rows.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.bpe import byte_alphabet, read_vocabulary
from roadflow.session import fresh_work_dir

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token put after every document.
CLOSING = 2
#: Parts in which the pieces of one length are numbered.
PARTS = 128

Configuration = tuple[tuple[int, int], ...]     # (length, how many of it), longest first


def _tokenizer(spec: str) -> tiktoken.Encoding:
    """Encoder for a byte-level vocabulary file; merges are ranked by token id."""
    spec = json.loads(spec)
    byte_of = {c: b for b, c in byte_alphabet().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def pieces(docs: DataFrame, vocabulary: str, capacity: int, digests: bool) -> DataFrame:
    """Token ids of every document and its closing token, cut into pieces; only the first may be shorter than the rest."""
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(spec.value)
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                ids = np.array(encoder.encode(text.as_py() or "", allowed_special="all") + [CLOSING], "<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                parts = [ids[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(ids)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("doc_id")[row], len(parts)), pa.array(range(len(parts)), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in parts], pa.int64()),
                     pa.array(map(zlib.crc32, parts), pa.int64()) if digests else pa.array(parts, pa.binary())], names)

    rows = docs.select("doc_id", "text")
    names = ["doc_id", "piece", "start", "length", "ids_crc32" if digests else "ids"]
    kinds = [rows.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "long" if digests else "binary"]
    return rows.mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def heaviest(weights: np.ndarray) -> Configuration:
    """The configuration of greatest total weight, by dynamic programming; weights[l] belongs to length l."""
    capacity = len(weights) - 1
    best = np.zeros(capacity + 1)           # best[capacity - c]: greatest weight within c tokens
    last = [0] * (capacity + 1)
    for c in range(1, capacity + 1):
        total = weights[1:c + 1] + best[capacity - c + 1:]
        at = int(total.argmax())
        best[capacity - c], last[c] = total[at], at + 1
    held: dict[int, int] = {}
    room = capacity
    while room:
        if weights[last[room]] > 0:
            held[last[room]] = held.get(last[room], 0) + 1
        room -= last[room]
    return tuple(sorted(held.items(), reverse=True))


def fractional(counts: np.ndarray, rate: float = 1.0, gain: float = 3.0) -> dict[Configuration, float]:
    """Multiplicative weights for the configuration program: how often to use each configuration.

    A pass covers all lengths.  Within it the weight of a length falls by `rate` as it gets ahead of the others.  For
    the next pass the lengths that were left with wasteful configurations gain weight.  The fewer lengths there are,
    the finer the steps and the more passes.
    """
    sizes, capacity = np.arange(len(counts)), len(counts) - 1
    tokens = float(counts @ sizes)
    weights = sizes / capacity
    share = min(1.0, np.count_nonzero(counts) / 100 + 0.02)        # of a length's pieces, at most, in one step
    best: dict[Configuration, float] = {}
    for _ in range(int(min(4, 1 / max(share, 0.1)))):
        covered, wasted, done = np.zeros(len(counts)), np.zeros(len(counts)), 0.0
        used: dict[Configuration, float] = {}
        while (left := (counts > 0) & (covered < 1)).any():
            chosen = heaviest(np.where(left, weights * np.exp(rate * (done - covered)), 0.0))
            lengths, times = np.array(chosen).T
            supply = counts[lengths] / times
            amount = min(((1 - covered[lengths]) * supply).min() + 1e-9, share * supply.min())
            held = float(lengths @ times)
            covered[lengths] += amount / supply
            wasted[lengths] += amount / supply * (1 - held / capacity)
            done += amount * held / tokens
            used[chosen] = used.get(chosen, 0.0) + amount
        if not best or sum(used.values()) < sum(best.values()):
            best = used
        weights = weights * np.exp(gain * wasted)
    return best


def best_fit(counts: np.ndarray) -> list[tuple[int, Configuration]]:
    """Longest pieces first, each into the fullest sequence that has room; equal sequences are handled together."""
    capacity = len(counts) - 1
    by_room: list[list[tuple[int, Configuration]]] = [[] for _ in range(capacity + 1)]
    open_rooms = np.zeros(capacity + 1, bool)
    open_rooms[capacity] = True             # new sequences: as many as needed
    for length in map(int, np.flatnonzero(counts)[::-1]):
        left = int(counts[length])
        while left:
            room = length + int(open_rooms[length:].argmax())
            number, held = by_room[room].pop() if by_room[room] else (left, ())
            fits = min(room // length, max(1, left // number))
            filled = min(number, left // fits)
            if filled < number and room < capacity:
                by_room[room].append((number - filled, held))
            open_rooms[room] = room == capacity or bool(by_room[room])
            by_room[room - fits * length].append((filled, (*held, (length, fits))))
            open_rooms[room - fits * length] = True
            left -= filled * fits
    return [group for groups in by_room for group in groups if group[1]]


def plan(counts: np.ndarray) -> list[tuple[int, Configuration]]:
    """Configurations and how many sequences use each; together they hold exactly the counted pieces.

    Tries how much of the solution to keep, and how much room a kept configuration may leave.
    """
    capacity, used = len(counts) - 1, fractional(counts)
    room = {held: capacity - sum(length * times for length, times in held) for held in used}
    order = sorted(used, key=lambda held: (room[held], -used[held]))
    best = best_fit(counts)
    for wasted in (0, capacity // 256, capacity // 32, capacity):
        for kept in (1.0, 0.7, 0.4):
            left, rounded = counts.copy(), []
            for held in order:
                if room[held] > wasted:
                    break
                number = min([math.ceil(kept * used[held]), *(int(left[length]) // times for length, times in held)])
                if number:
                    rounded.append((number, held))
                    for length, times in held:
                        left[length] -= number * times
            rounded += best_fit(left)
            best = min(best, rounded, key=lambda groups: sum(number for number, _ in groups))
    return best


def places(planned: list[tuple[int, Configuration]], capacity: int) -> dict[int, np.ndarray]:
    """Per length the runs of places for its pieces: number of the run's first piece, pieces a sequence, first sequence, offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = [0] * (capacity + 1), 0
    for number, held in planned:
        offset = 0
        for length, times in held:
            runs.setdefault(length, []).append((taken[length], times, sequence, offset))
            taken[length] += number * times
            offset += times * length
        sequence += number
    return {length: np.array(rows, np.int64).T for length, rows in runs.items()}


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, digests: bool = False) -> DataFrame:
    """Pack all `docs` (doc_id, text; other columns are ignored) into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start (the document's tokens before it), length, ids (little-endian
    32-bit integers; with `digests` their ids_crc32 instead), sequence_id and offset, its place there.
    `vocabulary` is a byte-level tokenizer file, by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "pieces")
    pieces(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity,
           digests).write.parquet(folder)
    cut = spark.read.parquet(folder)
    columns = cut.columns
    short = cut.where(F.col("length") < capacity).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int"))

    found = np.zeros((capacity + 1, PARTS), np.int64)       # at most capacity * PARTS rows reach the driver
    for length, part, number in short.groupBy("length", "part").count().collect():
        found[length, part] = number
    runs = places(plan(found.sum(axis=1)), capacity)
    before = spark.sparkContext.broadcast((np.cumsum(found, axis=1) - found, runs))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier, runs = before.value
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy() for c in ("length", "part", "number"))
            number = number - 1 + earlier[length, part]
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for size in np.unique(length):
                rows = np.flatnonzero(length == size)
                first, times, start, base = runs[int(size)]
                run = np.searchsorted(first, number[rows], "right") - 1
                within = number[rows] - first[run]
                sequence[rows] = start[run] + within // times[run]
                offset[rows] = base[run] + within % times[run] * size
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    numbered = short.withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    placed = numbered.select(*columns, "part", "number").mapInArrow(place, f"{fields}, sequence_id long, offset long")
    whole = cut.where(F.col("length") == capacity)          # each fills a sequence of its own, numbered below zero
    return placed.unionByName(whole.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                                           F.lit(0).cast("long").alias("offset")))
