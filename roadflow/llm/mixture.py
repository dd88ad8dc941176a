"""Mixing sources to target weights by iterative proportional fitting.

Documents are summed up by source, language and topic.  The token weights of
these cells are raked: scaled so that each source has its target share, then
each language, then each topic, again until all three hold at once.  What a cell
gained or lost against its tokens gives the expected number of copies of its
documents in the sample.  A cell too small for its share is repeated: its documents
are taken as often as the whole part says, and once more with the remainder as
probability.  Everything runs as DataFrame operations; only the cells, one row for
each combination that occurs, are iterated over.

Nulls form groups of their own.  Which documents are drawn depends only on their
id, text and the seed, so equal rows are taken equally often and a rerun gives the
same sample.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import packed
from roadflow.session import checkpoint_root

DIMENSIONS = ("source", "lang", "topic")
TEMPER = 0.5          # without given targets: shares to this power, which lifts small groups
KEEP = 0.5            # tokens of the sample, repeats included, as a share of all tokens
TOLERANCE, SWEEPS = 0.01, 12
BROADCAST_CELLS = 200_000


def token_count(text: Column) -> Column:
    """Words between white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic by form: tables, contact details, legal notices, or prose."""
    return (F.when(text.contains(" | "), "table").when(text.contains("@"), "contact")
            .when(text.ilike("%license%") | text.ilike("%copyright%"), "legal").otherwise("prose"))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _targets(cells: DataFrame, dimension: str, given: Mapping[str, float] | None) -> DataFrame:
    """Target share of each value; shares of given values are scaled to sum to one over those that occur."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("tokens"))
    if given is None:
        wanted = F.pow("tokens", F.lit(TEMPER))
    else:
        table = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])
        wanted = F.coalesce(F.try_element_at(table, F.col("value")), F.lit(0.0))
    sums = sums.select("value", wanted.alias("wanted"))
    total = sums.agg(F.sum("wanted").alias("all"))
    return sums.join(F.broadcast(total)).select("value", (F.col("wanted") / F.col("all")).alias("target"))


def rake(cells: DataFrame, dimensions: Sequence[str], targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Add `weight`, shares of the whole that meet all targets as closely as the occurring cells allow."""
    goals = {d: _targets(cells, d, targets.get(d)).checkpoint() for d in dimensions}
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(SWEEPS):
        error = F.lit(0.0)
        for d in dimensions:
            now = fitted.groupBy(F.col(d).alias("value")).agg(F.sum("weight").alias("held"))
            factor = (now.join(goals[d].withColumnRenamed("value", "goal"), _same("value", "goal"))
                      .select("value", F.when(F.col("held") > 0, F.col("target") / F.col("held"))
                              .otherwise(0.0).alias("factor")))
            fitted = fitted.join(factor, _same(d, "value")).withColumn("weight", F.col("weight") * F.col("factor"))
            error = F.greatest(error, F.when(F.col("factor") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0))
            fitted = fitted.withColumn("error", error).drop("value", "factor")
            error = F.col("error")
        fitted = fitted.checkpoint()
        if (fitted.agg(F.max("error")).first()[0] or 0.0) < TOLERANCE:
            break
        fitted = fitted.drop("error")
    return fitted.drop("error")


def _expected_copies(cells: DataFrame, keep: float) -> DataFrame:
    """Add `expected`, copies of each document: proportional to weight per token, `keep` of all tokens in sum."""
    sums = cells.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight")).first()
    scale = keep * sums["tokens"] / sums["weight"] if sums["weight"] else 0.0
    return cells.withColumn("expected", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens") * scale).otherwise(0.0))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP, seed: int = 7,
        text: str = "text", doc_id: str = "doc_id", source: str = "source", lang: str = "lang") -> DataFrame:
    """All rows of `docs` as struct `row`, with doc_id, source, lang, topic, tokens, probability (of being in the sample),
    kept (whether it is), expected (mean number of copies) and copies (their number in the sample).

    `targets` may name, for source, lang or topic, the wanted share of each value; values left out get none.
    """
    checkpoint_root(docs.sparkSession)
    words = F.col(f"`{text}`")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), words), 11) / float(1 << 53)
    rows = docs.select(packed(docs), F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
                       F.col(f"`{lang}`").alias("lang"), text_topic(F.coalesce(words, F.lit(""))).alias("topic"),
                       token_count(words).alias("tokens"), draw.alias("draw"))
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    cells = _expected_copies(rake(cells, DIMENSIONS, targets or {}), keep)
    cells = cells.select(*[F.col(d).alias(f"cell_{d}") for d in DIMENSIONS], "expected")
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    matched = _same("source", "cell_source") & _same("lang", "cell_lang") & _same("topic", "cell_topic")
    copies = F.floor("expected") + (F.col("draw") < F.col("expected") - F.floor("expected")).cast("long")
    return rows.join(cells, matched).select("row", "doc_id", *DIMENSIONS, "tokens",
                                            F.least(F.lit(1.0), "expected").alias("probability"),
                                            (copies > 0).alias("kept"), "expected", copies.alias("copies"))


def sample(docs: DataFrame, *args, **options) -> DataFrame:
    """The sample that `mix` describes, with the columns of `docs`: each row as often as it has copies."""
    taken = mix(docs, *args, **options).where("kept")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
