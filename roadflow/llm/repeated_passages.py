"""Removal of passages that occur more than once, by column-wise suffix sorting.

Every byte covered by a 400-byte string that also starts anywhere else goes.

Each window of 400 bytes has an anchor, the 64-byte string in it with the lowest
hash.  Equal windows have equal anchors at equal places, so it is enough to compare
the surroundings of anchors that occur more than once.  A task sorts the
surroundings of its anchors as a collection of strings: from the last column to the
first, one symbol of every string is inserted, and the order of all suffixes and
the common prefixes of neighbours are updated from those of the column before.
Where a neighbour shares 400 symbols, the window is repeated.

Texts are UTF-8 bytes, null counts as empty; matches never cross texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.exact_copies import mark_repeated

WINDOW, GRAM = 400, 64
REACH = WINDOW - GRAM              # bytes before and after an anchor that its windows can hold
STRING = REACH + WINDOW
ANCHORS_PER_GROUP = 8_000           # of all anchors; those that occur once are left out before
COMBINED = 50_000                   # anchors that a task holds while it combines equal surroundings
ROWS = 1_000                        # texts or surroundings that are copied at once
BROADCAST_CUTS = 500_000            # in all texts together, some 20 MB
BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + STRING + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every 64-byte string of at most `PIECE + STRING` bytes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + 1) * POWERS[:len(data)])))
    out = (sums[GRAM:] - sums[:-GRAM]) * INVERSES[:len(data) - GRAM + 1]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """Lowest or highest of each `width` neighbours, from running values within blocks of that width."""
    count = len(values) - width + 1
    padded = np.concatenate((values, np.full(-len(values) % width, fill, np.uint64))).reshape(-1, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    behind = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows, piece by piece so that memory stays bounded."""
    places, hashes = [], []
    for start in range(0, len(data) - WINDOW + 1, PIECE):
        own = gram_hashes(data[start:start + PIECE + WINDOW - 1])
        lowest = sliding(own, REACH + 1, np.minimum, (1 << 64) - 1)
        around = np.concatenate((np.zeros(REACH, np.uint64), lowest, np.zeros(REACH, np.uint64)))
        at = np.flatnonzero(sliding(around, REACH + 1, np.maximum, 0) == own)
        places.append(at + start)
        hashes.append(own[at])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(hashes)[first]


def repeated_columns(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last column where a string's window is repeated by another string in the same column, else -1.

    `columns` has STRING rows and one string in each column; symbol 0 stands beyond a text's ends and equals nothing.
    """
    count = columns.shape[1]
    order, common = np.arange(count), np.zeros(count, np.int32)  # common[i]: prefix shared by order[i - 1] and order[i]
    first, last = np.full(count, -1), np.full(count, -1)
    for column in range(STRING - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        # Strings with the same symbol keep their order; what they share is the least of what lay between them.
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)) + 1
        new = np.zeros(count, np.int32)
        if len(same):
            ranges = np.empty(2 * len(same), np.int64)
            ranges[::2], ranges[1::2] = moved[same - 1] + 1, moved[same] + 1
            new[same] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1 if column < STRING - 1 else 1
        order, common = order[moved], new
        if column <= REACH:
            long = np.flatnonzero(common >= WINDOW)
            hit = np.concatenate((order[long], order[long - 1]))
            first[hit] = column
            last[hit[last[hit] < 0]] = column
    return first, last


def _grams(docs: DataFrame) -> DataFrame:
    """The hash of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(np.frombuffer(t.as_buffer(), np.uint8))[1] for t in batch.column("data")]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["gram"])

    return docs.select("data").mapInArrow(run, "gram long")


def _strings(docs: DataFrame) -> DataFrame:
    """gram, start and around (the STRING bytes that an anchor's windows can hold, and its place in them), with the
    texts and places that have them.  Equal surroundings are combined before they are shuffled."""
    def rows(texts: list[memoryview], keys: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        # Surroundings overlap and have several times their texts' size: their hashes are held, and few are copied at once.
        text, places, grams, hashes = map(np.concatenate, zip(*found))
        starts = np.minimum(places, REACH)
        order = np.lexsort((hashes, starts, grams))
        text, places, grams, hashes, starts = (x[order] for x in (text, places, grams, hashes, starts))
        which, begins, ends = text.tolist(), (places - starts).tolist(), (places + WINDOW).tolist()

        def around(i: int) -> bytes:
            return bytes(texts[which[i]][begins[i]:ends[i]])

        new = np.ones(len(order) + 1, bool)
        alike = (grams[1:] == grams[:-1]) & (starts[1:] == starts[:-1]) & (hashes[1:] == hashes[:-1])
        for i in (np.flatnonzero(alike) + 1).tolist():
            new[i] = around(i) != around(i - 1)
        bounds = np.flatnonzero(new)
        for low in range(0, len(bounds) - 1, ROWS):
            own = bounds[low:low + ROWS + 1]
            heads, offsets, members = own[:-1], pa.array(own - own[0], pa.int32()), slice(own[0], own[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[heads]), pa.array(starts[heads]), pa.array(map(around, heads.tolist()), pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys[text[members]])),
                 pa.ListArray.from_arrays(offsets, pa.array(places[members]))],
                ["gram", "start", "around", "text_keys", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [memoryview(text.as_buffer()) for text in batch.column("data")]
            keys = batch.column("text_key").to_numpy()
            found, count = [], 0
            for i, text in enumerate(texts):
                at, grams = anchors(np.frombuffer(text, np.uint8))
                if len(at):
                    hashes = [hash(bytes(text[max(0, place - REACH):place + WINDOW])) for place in at.tolist()]
                    found.append((np.full(len(at), i), at, grams.view(np.int64), np.array(hashes)))
                    count += len(at)
                if count >= COMBINED:
                    yield from rows(texts, keys, found)
                    found, count = [], 0
            if found:
                yield from rows(texts, keys, found)

    return docs.mapInArrow(run, "gram long, start long, around binary, text_keys array<long>, places array<long>")


def _covered(table: pa.Table) -> pa.Table:
    """Ranges of bytes (text_key, first, last) that repeated windows of a group of anchors cover."""
    # Equal surroundings are sorted once; where several anchors have them, all their windows are repeated.
    around = table.column("around").dictionary_encode().combine_chunks()
    strings, which = np.unique(around.indices.to_numpy().astype(np.int64) * STRING + table.column("start").to_numpy(),
                               return_inverse=True)
    texts, starts = strings // STRING, strings % STRING
    lengths = pc.binary_length(around.dictionary).to_numpy()[texts]
    columns = np.zeros((STRING, len(strings)), np.uint16)
    for low in range(0, len(strings), ROWS):
        own = slice(low, low + ROWS)
        begin = REACH - starts[own, None]
        inside = (np.arange(STRING) >= begin) & (np.arange(STRING) < begin + lengths[own, None])
        symbols = np.zeros(inside.shape, np.uint16)
        symbols[inside] = np.frombuffer(b"".join(around.dictionary.take(pa.array(texts[own])).to_pylist()), np.uint8)
        symbols[inside] += 1
        columns[:, own] = symbols.T
    first, last = repeated_columns(columns)
    found_in = table.column("places").combine_chunks()
    which = np.repeat(which, found_in.value_lengths().to_numpy())
    several = np.bincount(which, minlength=len(strings)) > 1
    hit = (several | (first >= 0))[which]
    first, last = np.where(several, -starts, first - REACH), np.where(several, lengths - starts, last + WINDOW - REACH)
    which, places = which[hit], found_in.flatten().to_numpy()[hit]
    keys = table.column("text_keys").combine_chunks().flatten().to_numpy()[hit]
    return pa.table({"text_key": keys, "first": places + first[which], "last": places + last[which]})


def remove_repeated(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, kept (remaining bytes), n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256."""
    data = F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8")
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), data.alias("data"),
                       F.xxhash64(F.col(f"`{doc_id}`"), data).alias("text_key"))
    expected = (rows.agg(F.sum(F.length("data"))).first()[0] or 0) * 2 // REACH  # anchors lie half a reach apart
    shared = mark_repeated(_strings(rows.select("text_key", "data")), F.col("gram"), _grams(rows), expected)
    shared = shared.where("maybe").drop("maybe")
    groups = 1 + expected // ANCHORS_PER_GROUP
    ranges = (shared.groupBy(F.pmod(F.xxhash64("gram"), F.lit(groups)).alias("group"))
              .applyInArrow(_covered, "text_key long, first long, last long"))
    spans = (ranges.groupBy(F.col("text_key").alias("cut_key")).agg(F.sort_array(F.collect_set(F.struct("first", "last")))
                                                                    .alias("cuts")).checkpoint())
    cuts = spans.agg(F.sum(F.size("cuts"))).first()[0] or 0
    spans = F.broadcast(spans) if cuts <= BROADCAST_CUTS else spans.hint("merge")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(low, ROWS) for whole in batches for low in range(0, max(1, whole.num_rows), ROWS)):
            out = []
            for raw, cuts in zip(batch.column("data").to_pylist(), batch.column("cuts").to_pylist()):
                kept, done, runs = [], 0, 0
                for cut in cuts or []:
                    if cut["first"] > done or not runs:
                        kept.append(raw[done:cut["first"]])
                        runs += 1
                    done = max(done, cut["last"])
                kept = b"".join([*kept, raw[done:]])
                out.append((kept, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, F.col("text_key") == F.col("cut_key"), "left").select("doc_id", "data", "cuts").mapInArrow(
        run, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
