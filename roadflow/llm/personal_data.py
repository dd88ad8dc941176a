"""Personal data in text: plain, and disguised against scrapers.

Plain identifiers are found by pattern.  Then a transducer rewrites disguises:
look-alike letters become Latin ones, spelled digits become digits, and forms of
"at" and "dot" become signs.  It remembers which source characters every
rewritten stretch stands for, so identifiers found in the rewritten text are
reported at their place in the source.  These spans come on top; plain ones are
never changed.  Null counts as empty text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin letters below them.
LOOKALIKES = str.maketrans("аеорсхуіјѕԁһАВЕКМНОРСТХУІЈЅοαεικνρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                           "aeopcxyijsdhABEKMHOPCTXYIJSoaeiknptuxABEZHIKMNOPTYX")
#: Full-width forms stand a fixed distance above ASCII.
LOOKALIKES |= {0xFF01 + i: 0x21 + i for i in range(94)}
ODD_LETTER = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_RUN = f"{_DIGIT}(?:[ -]{_DIGIT})*"
_DOT = r"(?:\.| dot | ?[\[({<] ?(?:dot|\.) ?[\])}>] ?)"
_HOST = rf"[\w-]++(?:{_DOT}[\w-]++){{0,3}}?{_DOT}[a-z]{{2,}}"
#: "(at)" and "[dot]"; "name at host.org", with dots in any form; "dot" between words; spelled digits, seven or more or
#: next to other digits, with "plus" before them or not.  The patterns above decide what the rewritten text holds.
DISGUISE = re.compile(
    r"(?P<sign>[\[({<] ?(?:at|dot|@|\.) ?[\])}>])"
    rf"| (?<=\w )(?P<at>at) (?!(?:the|an?|this|that|each|every) dot )(?={_HOST}\b)"
    r"| (?<=\w )(?P<dot>dot) (?=\w)"
    rf"|\b(?P<digits>(?:plus[ -])?(?:{_DIGIT}(?:[ -]{_DIGIT}){{6,}}"
    rf"|(?:(?<=[0-9][ -])|(?<=[0-9]\()|(?<=[0-9] \()|(?<= dot )){_RUN}"
    rf"|{_RUN}(?=[ )-]{{1,2}}[0-9]| dot (?:[0-9]|{_DIGIT}\b)))|(?<![0-9] )plus[ -](?=[0-9]))\b", re.IGNORECASE)
#: In lower-case text, what every disguise has at least one of; each starts with few characters, which makes them fast.
HINTS = [re.compile(x) for x in (r"[\[({<] ?(?:at|dot|@|\.) ?[\])}>]", " dot ", r" at [\w-]+\.\w",
                                 rf"[0-9][ (-]{{1,2}}{_DIGIT}\b", rf"(?:{_DIGIT}|plus)[ )-]{{1,2}}[0-9]",
                                 rf"[ -]{_DIGIT}[ -]{_DIGIT}[ -]")]
#: Words that, before "at" and a host with plain dots, tell of a site and not of a mailbox.
NO_NAMES = frozenset("""and are available be found here hosted is it learn located look looking me more now online or out
    see them today up us visit was website were you""".split())


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part before each @ and domain after it; every character is looked at a few times at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        done = domain.end() if domain else at + 1
        if domain:
            yield at - local, done
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of the identifiers that stand in `text` as they are."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def _rewritten(m: re.Match) -> str:
    if m["digits"]:
        words = re.findall("[a-z]+", m["digits"].lower())
        return "".join("+" if w == "plus" else DIGITS[w] for w in words)
    word = (m["sign"] or m["at"] or m["dot"]).lower()
    return "@" if "at" in word or "@" in word else "."


def _no_mailbox(text: str, start: int, end: int) -> bool:
    """Whether " at " from `start` to `end` stands before a web address, as in "visit us at example.com", or before a full
    stop without a blank, as in "stayed at home.Then"."""
    host = DOMAIN.match(text, end)
    if not host:
        return False
    word = text[max(0, start - 20):start].split(" ")[-1].lower()
    last = host[0].split(".")[-1]
    return word in NO_NAMES or host[0].lower().startswith("www.") or host[0][0].islower() and last.istitle()


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans, in source characters, of identifiers that show only once disguises are rewritten."""
    odd = not text.isascii() and ODD_LETTER.search(text)
    source = text.translate(LOOKALIKES) if odd else text
    if not odd:
        lower = source.lower()
        if not any(hint.search(lower) for hint in HINTS):
            return []
    out, pieces, size, done = [], [], 0, 0  # pieces: (place in the new text, source start, source end, rewritten)

    def add(part: str, start: int, end: int, changed: bool) -> None:
        nonlocal size
        if part:
            pieces.append((size, start, end, changed))
            out.append(part)
            size += len(part)

    for m in DISGUISE.finditer(source):
        start, end = m.span()
        if m["at"] and _no_mailbox(source, start, end):
            continue
        if m["sign"]:  # blanks around the sign belong to the disguise
            start -= source[max(done, start - 1):start] == " "
            end += source[end:end + 1] == " "
        add(source[done:start], done, start, False)
        add(_rewritten(m), start, end, True)
        done = end
    if not pieces and not odd:
        return []
    add(source[done:], done, len(source), False)
    places = [p[0] for p in pieces]

    def back(at: int, is_end: bool) -> int:
        place, start, end, changed = pieces[bisect_right(places, at - is_end) - 1]
        return (end if is_end else start) if changed else start + at - place

    return [(back(start, False), kind, back(end, True)) for start, kind, end in plain_spans("".join(out))]


def find_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain spans, and all spans: disguised ones join where they overlap no plain one."""
    plain = plain_spans(text)
    taken = sorted((start, end) for start, _, end in plain)
    more, i = [], 0
    for span in sorted(disguised_spans(text)):
        while i < len(taken) and taken[i][1] <= span[0]:
            i += 1
        if all(end <= span[0] or start >= span[2] for start, end in taken[max(0, i - 1):i + 4]):
            more.append(span)
    return plain, sorted(plain + more)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, counts of plain identifiers by kind, base_sha256 of the plain spans, and
    `spans`, all spans as kind:start:end in code points, end exclusive."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py()) for t in batch.column("text")]
            counts = [pa.array([sum(s[1] == k for s in plain) for plain, _ in found], pa.int64()) for k in range(4)]
            digests = [hashlib.sha256(_joined(plain).encode()).hexdigest() for plain, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()),
                 pa.array([_joined(every) for _, every in found], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, "
                                "base_sha256 string, spans string")
