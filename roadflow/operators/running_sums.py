"""Totals up to a moment: sums over any span of time as the difference of two lookups.

Joining every reading with every span that contains it multiplies rows when spans
overlap.  A running sum per key, looked up at a span's start and end, costs two rows
a span however many readings lie within.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def sums_before(events: DataFrame, moments: DataFrame, key: str, measures: list[str], block_us: int = HOUR_US) -> DataFrame:
    """For each distinct (key, t) of `moments`, the sum of the `measures` of that key's events before t.

    `t` is in microseconds; events at t itself don't count.  Running sums are formed within blocks of time and over
    the blocks' totals, so that no task holds a busy key's whole history.  Rows with a null key or time are ignored.
    """
    zeros = [F.lit(0).cast("long").alias(m) for m in measures]
    rows = (events.select(F.col(key).alias("k"), "t", *[F.col(m).cast("long").alias(m) for m in measures], F.lit(1).alias("late"))
            .unionByName(moments.select(F.col(key).alias("k"), "t", *zeros, F.lit(0).alias("late")).distinct())
            .where(F.col("k").isNotNull() & F.col("t").isNotNull())
            .withColumn("block", F.floor(F.col("t") / F.lit(block_us))))
    within = Window.partitionBy("k", "block").orderBy("t", "late").rowsBetween(Window.unboundedPreceding, 0)
    inside = (rows.select("k", "t", "block", "late", *[F.sum(m).over(within).alias(m) for m in measures])
              .where(F.col("late") == 0).drop("late"))
    earlier = Window.partitionBy("k").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("k", "block").agg(*[F.sum(m).alias(m) for m in measures])
              .select("k", "block", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_earlier") for m in measures]))
    return inside.join(blocks, ["k", "block"]).select(
        F.col("k").alias(key), "t", *[(F.col(m) + F.col(f"{m}_earlier")).alias(m) for m in measures])
