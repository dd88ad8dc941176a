"""Licence notices in text, by a positional index of rare licence words.

Every licence template is a sequence of words.  How many documents hold each of
those words is counted over the whole corpus; a template is indexed under its
rarest ones.  In a document, each rare word found proposes where a template
would have to start, the template's other rare words are looked up at their
relative positions, and a place counts only if the mandatory key phrase stands
there word for word.  Everything is done inside one row, with Spark's array
functions; only the word counts are shuffled.

Words are runs of digits, a-z (after lower-casing A-Z) and characters beyond
ASCII.  Null counts as empty text and gives no labels.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import ascii_lower

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """`phrase` is mandatory and stands inside `notice`; the other words of the notice may differ in part."""
    label: str
    phrase: str
    notice: str = ""


#: Names of licences, each found wherever it stands.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: Opening words of licence texts, which need not name the licence.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met"),
    Template("apache", "licensed under the apache license",
             "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license"),
    Template("mpl", "mozilla public license",
             "subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed"),
    Template("cc-by", "creative commons attribution", "licensed under a creative commons attribution"),
)
RARE_WORDS = 4     # words of a notice that are looked up and compared by position
AGREEMENT = 0.5    # least share of their weight that must stand at its relative position


def _words(text: str) -> list[str]:
    return text.split()


def rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of the licence words over all rows of `words`."""
    known = F.array(*map(F.lit, vocabulary))
    counts = (words.select(F.explode(F.array_append(F.array_intersect("words", known), F.lit(""))).alias("word"))
              .groupBy("word").count())
    held = {r["word"]: r["count"] for r in counts.collect()}  # at most one row per vocabulary word
    return {w: math.log((1 + held.get("", 0)) / (1 + held.get(w, 0))) + 1 for w in vocabulary}


def _places(template: Template, named: bool, idf: dict[str, float]) -> Column:
    """Where `template` stands in the row's words: array of (start, label, named, score)."""
    notice, phrase = _words(template.notice or template.phrase), _words(template.phrase)
    text = " ".join(notice)
    phrase_at = len(_words(text[:text.index(template.phrase)]))
    by_rarity = sorted(range(len(notice)), key=lambda i: (-idf[notice[i]], i))
    # Each place holds the whole phrase, so the phrase's rarest word proposes every one of them.
    anchor = next(i for i in by_rarity if phrase_at <= i < phrase_at + len(phrase))
    rare = by_rarity[:RARE_WORDS]
    weight = sum(idf[notice[i]] for i in rare)

    def stands(start: Column) -> Column:
        return F.slice("words", start + phrase_at + 1, len(phrase)) == F.array(*map(F.lit, phrase))

    def agreement(start: Column) -> Column:
        shares = [F.when(F.try_element_at("words", F.when(start + i >= 0, start + i + 1)) == notice[i],
                         idf[notice[i]] / weight).otherwise(0.0) for i in rare]
        return F.least(F.lit(1.0), reduce(lambda a, b: a + b, shares))

    starts = F.transform(F.filter("hits", lambda h: h["word"] == notice[anchor]), lambda h: h["at"] - anchor)
    starts = F.filter(starts, lambda s: (s + phrase_at >= 0) & stands(s))
    places = F.transform(starts, lambda s: F.struct(
        (s + phrase_at).alias("start"), F.lit(template.label).alias("label"), F.lit(named).alias("named"),
        agreement(s).alias("score")))
    return F.filter(places, lambda p: p["score"] >= AGREEMENT)


def find_licences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  names: tuple[Template, ...] = NAMES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places of licence names), first_word and last_word (their
    smallest and largest start), base_labels, labels (those of notices too), score (best positional agreement)."""
    words = docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                        F.regexp_extract_all(ascii_lower(F.col(f"`{text}`")), F.lit(WORDS), F.lit(0)).alias("words"))
    templates = [*names, *notices]
    vocabulary = sorted({w for t in templates for w in _words(t.notice or t.phrase)})
    idf = rarity(words, vocabulary)
    anchors = sorted({max(_words(t.phrase), key=lambda w: idf[w]) for t in templates})
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(i.alias("at"), w.alias("word")))),
                    lambda h: h.isNotNull())
    nothing = "array<struct<start:int,label:string,named:boolean,score:double>>"
    places = F.concat(*[_places(t, t in names, idf) for t in templates])
    found = (words.withColumn("hits", F.when(F.arrays_overlap("words", F.array(*map(F.lit, anchors))), hits))
             .select("doc_id", F.size("words").cast("long").alias("n_words"),
                     F.when(F.size("hits") > 0, places).otherwise(F.array().cast(nothing)).alias("places")))
    named = F.filter("places", lambda p: p["named"])
    found = found.withColumn("named", named)
    joined = {c: F.array_join(F.array_sort(F.array_distinct(F.col(f"{p}.label"))), ",")
              for c, p in (("base_labels", "named"), ("labels", "places"))}
    return found.select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
                        F.array_min("named.start").cast("long").alias("first_word"),
                        F.array_max("named.start").cast("long").alias("last_word"),
                        joined["base_labels"].alias("base_labels"), joined["labels"].alias("labels"),
                        F.round(F.coalesce(F.array_max("places.score"), F.lit(0.0)), 6).alias("score"))
