"""Feed and archive health: malformed records, repeats and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import local_date, parse_stamp
from roadflow.operators.common import line_marks
from roadflow.operators.decode import classify_records


def prior_max(df: DataFrame, order_col: str, value_col: str, partition: Sequence[str] = (),
              block: int = 1_000_000) -> DataFrame:
    """Adds `prior_max`: the greatest `value_col` among rows earlier in `order_col` order.

    A parallel prefix scan: rows are cut into blocks of `block` consecutive
    order values; a window inside each block gives the in-block prefix, and a
    window over the (few) per-block maxima gives what came before the block.
    No task ever holds more than one block, unlike a window over the whole
    ordered table.
    """
    keys = list(partition)
    blk = F.floor(F.col(order_col) / F.lit(block))
    with_blk = df.withColumn("_blk", blk)
    block_max = with_blk.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = block_max.select(*keys, "_blk", F.max("_bmax").over(wb).alias("_before"))
    wi = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = with_blk.withColumn("_inner", F.max(value_col).over(wi))
    return (inner.join(before, [*keys, "_blk"], "left")
            .withColumn("prior_max", F.greatest(F.col("_inner"), F.col("_before")))
            .drop("_blk", "_inner", "_before"))


def feed_quality_daily(envelope: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per topic and local arrival date: records, bad records, distinct values, repeats and late arrivals.

    A record is late when it arrived earlier than some record of its topic
    with a lower offset.
    """
    rows = prior_max(classify_records(envelope), "seq", "arrived_at", ["topic"])
    rows = rows.withColumn("local_date", local_date(F.col("arrived_at"), tz))
    per_value = rows.groupBy("topic", "local_date", "value").agg(
        F.count("*").alias("n"), F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.count_if(F.col("arrived_at") < F.col("prior_max")).alias("late"))
    out = per_value.groupBy("topic", "local_date").agg(
        F.sum("n").alias("records"), F.sum("bad").alias("bad_records"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_nulls"),
        F.sum("late").alias("late_records"))
    return out.select("topic", "local_date", "records", "bad_records", "distinct_values",
                      (F.col("records") - F.col("distinct_values") - F.col("_nulls")).alias("repeated_records"),
                      "late_records")


def archive_duplicate_audit(tables: dict[str, DataFrame], tz: str = DEFAULT_TZ) -> DataFrame:
    """Per raw archive and local date: lines, distinct lines and repeated lines.

    Distinct lines are counted in two aggregation steps (per whole line, told
    apart by its marks, then per day), both combined map-side.  Unreadable stamps share one row with a
    null date.
    """
    out = None
    for name, df in tables.items():
        day = local_date(parse_stamp(F.col("logged_at")), tz)
        per_line = (df.select(day.alias("local_date"), *line_marks(df.columns))
                    .groupBy("local_date", "_mark0", "_mark1").agg(F.count("*").alias("_n")))
        audit = per_line.groupBy("local_date").agg(F.sum("_n").alias("lines"), F.count("*").alias("distinct_lines"))
        audit = audit.select(F.lit(name).alias("table_name"), "local_date", "lines", "distinct_lines",
                             (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"))
        out = audit if out is None else out.unionByName(audit)
    return out
