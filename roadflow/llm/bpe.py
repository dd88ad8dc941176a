"""Byte-pair encoding and decoding by traversal of a prefix trie.

In byte-pair encoding the tokens of a word's prefix never depend on what
follows, up to the last token: a sequence is the encoding of its text exactly if
each neighbouring pair of tokens is.  So one token id per trie node, the last
token of the prefix that ends there, is enough to encode every word below it.
Distinct words enter the trie in sorted order, which visits it depth-first;
a shared prefix is computed once.  A word's tokens are read backwards from its
last token.  A word that is one token needs no trie.

Words are split as the vocabulary file's normaliser and pre-tokeniser say (NFC,
lower case, white space dropped, end-of-word mark).  Null counts as empty text.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "</w>"
#: Bounds on what one Python worker remembers between batches; beyond them only the words in use are kept.
MAX_NODES, MAX_WORDS, MAX_PAIRS = 300_000, 150_000, 300_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes words with one vocabulary; keeps the trie between calls."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = self.vocab | self.special
        self.strings = [""] * (max(ids.values()) + 1)
        for s, i in ids.items():
            self.strings[i] = s
        self.widths = [len(s.removesuffix(END)) if i not in self.special.values() else 0
                       for i, s in enumerate(self.strings)]
        self.reach: dict[str, int] = {}       # the longest token with the same last three letters
        for s in self.vocab:
            end = END if s.endswith(END) else ""
            letters = s.removesuffix(END)
            if len(letters) > 2:
                self.reach[letters[-3:] + end] = max(len(letters), self.reach.get(letters[-3:] + end, 0))
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes = {b: c for b, c in byte_alphabet().items()}
        self.words: dict[str, bytes] = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        self.pairs: dict[int, bool] = {}
        self.clear_trie()

    def clear_trie(self) -> None:
        self.child: dict[int, int] = {}
        self.last: list[int] = [-1]

    def forget(self, used: set[str]) -> None:
        """Free what has grown beyond its bound; words in `used` and special tokens stay known."""
        if len(self.last) > MAX_NODES:
            self.clear_trie()
        if len(self.pairs) > MAX_PAIRS:
            self.pairs = {}
        if len(self.words) > MAX_WORDS:
            self.words = {w: self.words[w] for w in used.union(self.special).intersection(self.words)}

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain merging by rank, for the few symbols of one or two tokens."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens (left -1: none) stay as they are when their text is encoded."""
        key = (left + 1) << 20 | right
        known = self.pairs.get(key)
        if known is None:
            a, b = self.strings[left] if left >= 0 else "", self.strings[right]
            symbols = list(a + b.removesuffix(END)) if b.endswith(END) else list(a + b)
            if b.endswith(END):
                symbols[-1] += END
            known = self.pairs[key] = self.merged(symbols) == ([a, b] if a else [b])
        return known

    def last_token(self, text: str, end: str, path: list[int]) -> int:
        """Last token of `text` + `end`; path[i] is the last token of text[:i]."""
        for start in range(max(0, len(text) - self.reach.get(text[-3:] + end, 2)), len(text)):
            token = self.vocab.get(text[start:] + end)
            if token is not None and self.neighbours(path[start], token):
                return token
        raise ValueError(f"the vocabulary cannot encode {text!r}")

    def add_word(self, word: str) -> bytes:
        text = "".join(map(self.bytes.__getitem__, word.encode("utf-8", "replace")))
        whole = self.vocab.get(text + END)
        if whole is not None and self.neighbours(-1, whole):
            return np.array([whole], "<u4").tobytes()
        node, path = 0, [-1]
        for i in range(1, len(text)):
            step = node << 9 | ord(text[i - 1])             # letters of the byte alphabet are below 512
            below = self.child.get(step)
            if below is None:
                below = self.child[step] = len(self.last)
                self.last.append(self.last_token(text[:i], "", path))
            node = below
            path.append(self.last[node])
        token, at, ids = self.last_token(text, END, path), len(text), []
        while True:
            ids.append(token)
            at -= self.widths[token]
            if not at:
                return np.array(ids[::-1], "<u4").tobytes()
            token = path[at]

    def split_words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return WORD.findall(text.lower())

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        parts = [self.split.split(t) if self.split and "<|" in t else [t] for t in texts]
        split = [[[p] if p in self.special else self.split_words(p) for p in ps] for ps in parts]
        used = {w for ps in split for p in ps for w in p}
        self.forget(used)
        words = self.words
        for word in sorted(used.difference(words)):
            words[word] = self.add_word(word)
        for ps in split:
            yield b"".join([words[w] for p in ps for w in p])

    def decode(self, ids: bytes) -> str:
        """Token strings joined by blanks, as a vocabulary file without a decoder is decoded."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _blocks(texts: list, characters: int = 4_000_000) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size > characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", doc_id: str = "doc_id",
           digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, ids (little-endian 32-bit integers) and decoded; with `digests`, doc_id, n_tokens,
    ids_sha256 and decoded_sha256 instead.  `vocabulary` is a tokenizer file's path, by default
    word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(
        read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(json.loads(spec.value))       # freed with the task; workers live on
        for batch in batches:
            done = 0
            for block in _blocks(batch.column("text").to_pylist()):
                ids = list(encoder.encode_all(block))
                keys = batch.column("doc_id").slice(done, len(block))
                done += len(block)
                decoded = map(encoder.decode, ids)
                if digests:
                    columns = [keys, pa.array([len(x) // 4 for x in ids], pa.int64()),
                               pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                               pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary()), pa.array(list(decoded))],
                                                     ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
                           else f"doc_id {kind}, ids binary, decoded string")
