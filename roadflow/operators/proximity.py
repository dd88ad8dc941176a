"""Space-time proximity joins without a nested loop.

Spark has no range join: a join whose only condition is |dlat| <= d and
|dt| <= s is planned as a nested loop (quadratic).  Here both sides get an
equi-join key of (time bucket, latitude cell, longitude cell).  The *build*
side keeps its own cell; the *probe* side is copied to every cell and bucket
its window can reach, so each true pair meets exactly once, and the exact
predicate then runs on candidate pairs only.  Skewed keys are left to AQE's
skew-join splitting, and small sides to its runtime broadcast check.

The number of pairs grows with the square of the readings per area and hour.
Where only a summary of each row's surroundings is wanted, `with_near` forms
it where both sides meet, so that no pair is ever shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Widening of the neighbour cell range that covers floating-point rounding of lat/deg.
_CELL_EPS = 1e-9


def _cells(x: Column, deg: float) -> Column:
    lo = F.floor(x / F.lit(deg) - F.lit(1.0 + _CELL_EPS))
    hi = F.floor(x / F.lit(deg) + F.lit(1.0 + _CELL_EPS))
    return F.sequence(lo, hi)


def proximity_pairs(probe: DataFrame, build: DataFrame, deg: float, lo_us: int, hi_us: int,
                    bucket_us: int | None = None) -> DataFrame:
    """Pairs with |b_lat - p_lat| <= deg, |b_lon - p_lon| <= deg and lo_us <= b_t - p_t <= hi_us.

    `probe` carries `p_lat`, `p_lon`, `p_t` and `build` carries `b_lat`,
    `b_lon`, `b_t` (times as epoch microseconds, LongType); all other columns
    pass through.  Rows with a null coordinate or time never match.
    """
    bucket_us = bucket_us or max(hi_us - lo_us, 1)
    b = (build.where(F.col("b_lat").isNotNull() & F.col("b_lon").isNotNull() & F.col("b_t").isNotNull())
         .withColumn("_tb", F.floor(F.col("b_t") / F.lit(bucket_us)))
         .withColumn("_cy", F.floor(F.col("b_lat") / F.lit(deg)))
         .withColumn("_cx", F.floor(F.col("b_lon") / F.lit(deg))))
    p = (probe.where(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull() & F.col("p_t").isNotNull())
         .withColumn("_tb", F.explode(F.sequence(F.floor((F.col("p_t") + F.lit(lo_us)) / F.lit(bucket_us)),
                                                  F.floor((F.col("p_t") + F.lit(hi_us)) / F.lit(bucket_us)))))
         .withColumn("_cy", F.explode(_cells(F.col("p_lat"), deg)))
         .withColumn("_cx", F.explode(_cells(F.col("p_lon"), deg))))
    pairs = p.join(b, ["_tb", "_cy", "_cx"])
    dt = F.col("b_t") - F.col("p_t")
    exact = ((F.abs(F.col("b_lat") - F.col("p_lat")) <= F.lit(deg))
             & (F.abs(F.col("b_lon") - F.col("p_lon")) <= F.lit(deg))
             & (dt >= F.lit(lo_us)) & (dt <= F.lit(hi_us)))
    return pairs.where(exact).drop("_tb", "_cy", "_cx")


def box_pairs(left: DataFrame, right: DataFrame, deg: float) -> DataFrame:
    """Pairs of points (a_lat, a_lon) x (b_lat, b_lon) with both differences <= deg (no time)."""
    b = (right.where(F.col("b_lat").isNotNull() & F.col("b_lon").isNotNull())
         .withColumn("_cy", F.floor(F.col("b_lat") / F.lit(deg)))
         .withColumn("_cx", F.floor(F.col("b_lon") / F.lit(deg))))
    a = (left.where(F.col("a_lat").isNotNull() & F.col("a_lon").isNotNull())
         .withColumn("_cy", F.explode(_cells(F.col("a_lat"), deg)))
         .withColumn("_cx", F.explode(_cells(F.col("a_lon"), deg))))
    pairs = a.join(b, ["_cy", "_cx"])
    exact = ((F.abs(F.col("b_lat") - F.col("a_lat")) <= F.lit(deg))
             & (F.abs(F.col("b_lon") - F.col("a_lon")) <= F.lit(deg)))
    return pairs.where(exact).drop("_cy", "_cx")


def codes(column: pa.ChunkedArray) -> np.ndarray:
    """Whole numbers that are equal where the values are; -1 for null."""
    return column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)


def with_near(probe: DataFrame, build: DataFrame, deg: float, lo_us: int, hi_us: int,
              prepare: Callable[[pa.Table], Callable[[float, float, int, np.ndarray], tuple]], result: str) -> DataFrame:
    """Every `probe` row with a summary of the `build` rows near it, near as in `proximity_pairs`.

    `prepare` gets the build rows of a block of space and time, ordered by `b_t`, and returns the function that makes
    the `result` columns from a probe's latitude, longitude and time and the positions of its near rows.  They are null
    where nothing is near.  A probe is in one block; build rows are copied to each block from which they can be seen.
    """
    side, block_us = 4 * deg, 4 * max(hi_us - lo_us, 1)
    keys = ["_tb", "_cy", "_cx"]

    def seen_from(x: Column) -> Column:
        return F.explode(F.sequence(F.floor((x - F.lit(deg)) / F.lit(side) - F.lit(_CELL_EPS)),
                                    F.floor((x + F.lit(deg)) / F.lit(side) + F.lit(_CELL_EPS))))

    b = (build.where(F.col("b_lat").isNotNull() & F.col("b_lon").isNotNull() & F.col("b_t").isNotNull())
         .withColumn("_tb", F.explode(F.sequence(F.floor((F.col("b_t") - F.lit(hi_us)) / F.lit(block_us)),
                                                  F.floor((F.col("b_t") - F.lit(lo_us)) / F.lit(block_us)))))
         .withColumn("_cy", seen_from(F.col("b_lat"))).withColumn("_cx", seen_from(F.col("b_lon"))))
    placed = F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull() & F.col("p_t").isNotNull()
    # Rows without a place or time have nothing near; they are spread evenly.
    p = (probe.withColumn("_tb", F.when(placed, F.floor(F.col("p_t") / F.lit(block_us)))
                          .otherwise(F.pmod(F.xxhash64(*probe.columns), F.lit(1000))))
         .withColumn("_cy", F.when(placed, F.floor(F.col("p_lat") / F.lit(side))))
         .withColumn("_cx", F.when(placed, F.floor(F.col("p_lon") / F.lit(side)))))
    names, added = probe.columns, StructType.fromDDL(result)

    def summarise(here: pa.Table, around: pa.Table) -> pa.Table:
        rows = [(None,) * len(added)] * here.num_rows
        if here.num_rows and around.num_rows:
            around = around.sort_by("b_t")
            lat, lon, t = (around[c].to_numpy() for c in ("b_lat", "b_lon", "b_t"))
            answer = prepare(around)
            at = here["p_t"].to_numpy()
            first, last = np.searchsorted(t, at + lo_us, "left"), np.searchsorted(t, at + hi_us, "right")
            for n, (y, x) in enumerate(zip(here["p_lat"].to_numpy(), here["p_lon"].to_numpy())):
                span = slice(first[n], last[n])
                near = np.flatnonzero((np.abs(lat[span] - y) <= deg) & (np.abs(lon[span] - x) <= deg)) + first[n]
                if len(near):
                    rows[n] = answer(y, x, at[n], near)
        out = here.select(names)
        for k, field in enumerate(to_arrow_schema(added)):
            out = out.append_column(field, pa.array([row[k] for row in rows], field.type))
        return out

    return p.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInArrow(summarise, StructType(probe.schema.fields + added.fields))
