"""Language identification by cross-parsing entropy.

A text is parsed into the longest phrases that occur in sample text of a
language; the better the language fits, the fewer phrases it takes.  Each phrase
costs as many bits as it takes to point into the sample, and the language with
the lowest cost wins.  Longest matches come from a suffix automaton per language.

The samples are bounded: `SAMPLE_ROWS` labelled rows for each language, an
excerpt of `SAMPLE_LETTERS` characters from each.  Texts themselves are parsed
whole, in blocks that numpy steps through side by side.

Runs of anything but letters count as one blank.  A text that is null or has no
letter gets `und` and score 0, as does every text if there are no labelled rows.
Ties go to the language that comes first in alphabetical order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.text import packed

SAMPLE_ROWS, SAMPLE_LETTERS = 80, 400
UNKNOWN = "und"
BLOCK = 512           # symbols parsed in one go; a phrase never crosses blocks
BLOCKS_AT_ONCE = 1 << 15
WIDTH = 64            # symbols told apart: padding, blank, any other letter and the sample's most frequent letters
PADDING, BLANK, OTHER, FIRST = 0, 1, 2, 3


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows exactly the substrings of `symbols`."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class Parser:
    """Counts the phrases that texts take in each language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        letters = np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))
        frequent = Counter(c for _, text in samples for c in text.lower() if c.isalpha()).most_common(WIDTH - FIRST)
        self.symbol = np.where(letters, OTHER, BLANK).astype(np.uint8)
        for i, (c, _) in enumerate(sorted(frequent)):
            self.symbol[ord(c)] = FIRST + i
        parts = [self.symbols(text) for _, text in samples]
        self.bits = np.log2([len(p) + 2 for p in parts])
        self.tables = [self.table(suffix_automaton(p.tolist())) for p in parts]

    def symbols(self, text: str) -> np.ndarray:
        coded = self.symbol[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
        blank = coded == BLANK
        return coded[~(blank & np.concatenate(([False], blank[:-1])))] if len(coded) else coded

    @staticmethod
    def table(moves: list[dict[int, int]]) -> np.ndarray:
        """Next state by state and symbol, times WIDTH; inverted (negative) where a new phrase begins."""
        start = np.zeros(WIDTH, np.int32)
        for c, to in moves[0].items():
            start[c] = to * WIDTH
        table = np.tile(~start, (len(moves), 1))
        for state, row in enumerate(moves):
            for c, to in row.items():
                table[state, c] = to * WIDTH
            table[state, PADDING] = state * WIDTH
        return table.ravel()

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases by language and block; `blocks` has one block in each column."""
        counts = np.ones((len(self.tables), blocks.shape[1]), np.int32)
        for table, count in zip(self.tables, counts):
            state = np.zeros(blocks.shape[1], np.int32)
            for symbols in blocks:
                state = table[state + symbols]
                begins = state >> 31
                count -= begins
                state ^= begins
        return counts

    def costs(self, texts: list[str]) -> np.ndarray:
        """Bits by language and text."""
        total = np.zeros((len(self.tables), len(texts)))
        waiting, owners = [], []

        def flush() -> None:
            if waiting:
                found = self.phrases(np.ascontiguousarray(np.concatenate(waiting).T))
                for row, counts in zip(total, found):
                    row += np.bincount(owners, counts, len(texts))
                waiting.clear()
                owners.clear()

        for i, text in enumerate(texts):
            symbols = self.symbols(text)
            blocks = np.zeros((-(-len(symbols) // BLOCK), BLOCK), np.uint8)
            blocks.ravel()[:len(symbols)] = symbols
            for at in range(0, len(blocks), BLOCKS_AT_ONCE):
                part = blocks[at:at + BLOCKS_AT_ONCE]
                waiting.append(part)
                owners.extend([i] * len(part))
                if len(owners) >= BLOCKS_AT_ONCE:
                    flush()
        flush()
        return total * self.bits[:, None]


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang",
          doc_id: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """Sample text of each language, from rows spread evenly by a hash of their id."""
    order = F.xxhash64(F.col(f"`{doc_id}`"))
    room = F.greatest(F.length("text") - SAMPLE_LETTERS, F.lit(1))
    rows = (labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"), order.alias("place"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", "place", F.substring("text", F.pmod("place", room).cast("int") + 1,
                                                 F.lit(SAMPLE_LETTERS)).alias("excerpt")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "excerpt"))
    samples: dict[str, list[str]] = {}
    for r in rows.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_ROWS).orderBy("lang", "rank").collect():
        samples.setdefault(r["lang"], []).append(r["excerpt"])
    return tuple((lang, " ".join(parts)) for lang, parts in samples.items())


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """The rows of `docs` as struct `row`, with lang_pred and score: how much cheaper (0 to 1) the best language is
    than the second."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            known = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(shared.value)
            best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                parser = _parser(shared.value)
                costs = parser.costs([texts[i] for i in np.flatnonzero(known)])
                best[known] = np.array(parser.languages, object)[costs.argmin(0)]
                lowest = np.sort(costs, axis=0)[:2]
                score[known] = 1 - lowest[0] / lowest[-1] if len(lowest) > 1 else 1.0
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(best, pa.string()), pa.array(score)],
                                             ["row", "lang_pred", "score"])

    column = F.col(f"`{text}`")
    rows = docs.select(packed(docs), column.alias("text"),
                       F.coalesce(column.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
