"""Shared building blocks: top-1 per group and sort keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in `order`; null keys form their own group.

    Planned as `row_number() == 1`, which Spark turns into a partial
    WindowGroupLimit before the shuffle, so even a very hot key sends at most
    one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_by_seq(df: DataFrame, keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """Keep the record with the lowest `seq` per key (first sighting)."""
    return first_per_group(df, keys, [F.col(seq).asc()])


def line_marks(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, `_mark0` and `_mark1`, that tell whole rows apart; a null counts as one more value.

    Grouping by them holds and moves 16 bytes a row in place of all its texts.
    """
    parts = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(F.lit(i), *parts).alias(f"_mark{i}") for i in (0, 1)]


def asc_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def ranked(df: DataFrame, order: Sequence[Column], limit: int | None = None,
           rank_col: str = "rank") -> DataFrame:
    """Global 1-based position in `order`, optionally keeping the first `limit`.

    With a limit this is a top-k (TakeOrderedAndProject keeps k rows per
    partition before the final merge); without, use it on already aggregated,
    small results only.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def filter_by_age(df: DataFrame, time_col: str, as_of, side: str, age="1 day", limit: int | None = 500,
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Rows at or before (`older`) or at or after (`newer`) the cutoff `as_of - age`, newest first.

    Works for any table with an instant column (incidents, speed bands, signs,
    camera frames); `order` adds tie-breaks after the time.  With a limit only
    the first `limit` rows are kept and `rank` gives their position.
    """
    from roadflow.functions.timefns import as_instant, as_interval, ts_lit
    cutoff = ts_lit(as_instant(as_of) - as_interval(age))
    if side == "older":
        rows = df.where(F.col(time_col) <= cutoff)
    elif side == "newer":
        rows = df.where(F.col(time_col) >= cutoff)
    else:
        raise ValueError("side must be 'older' or 'newer'")
    return ranked(rows, [F.col(time_col).desc(), *(order or [])], limit=limit)
