"""Preference pairs rendered for training: one shared prompt, two masked completions.

The chosen and the rejected conversation of a pair agree up to some turn.  That
longest common prefix is rendered once, as the prompt; what follows is rendered
for each side, and marks which characters a model is trained on (what the
assistant says).

The result has one row per rendered turn, in the order of `turn`, not one per
conversation: however long a conversation is, no task ever holds it whole.

Turns with the same number count as one place; rows repeated within a side count
once.  A turn without number comes last, a missing role is `unknown`, a missing
text is empty.  If both sides are equal, all is prompt; if they differ from the
start, or one side is missing, there is no prompt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST = (1 << 63) - 1


def format_preferences(turns: DataFrame) -> DataFrame:
    """`turns` has pair_id, side (chosen or rejected), turn, role and text; other columns are ignored.

    Returns pair_id, part (prompt, chosen or rejected), turn, role, rendered, loss_start and loss_end: the trained
    characters of `rendered`, end exclusive; both null where nothing is trained.
    """
    turns = turns.select("pair_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"),
                         F.coalesce("role", F.lit("unknown")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), "side")
    held = turns.groupBy("pair_id", "turn", "role", "text").agg(
        F.bool_or(F.col("side") == "chosen").alias("chosen"), F.bool_or(F.col("side") == "rejected").alias("rejected"))
    alike = F.col("chosen") & F.col("rejected")
    parting = (turns.groupBy("pair_id", "turn", F.xxhash64("role", "text").alias("said"))
               .agg(F.bool_or(F.col("side") == "chosen").alias("chosen"),
                    F.bool_or(F.col("side") == "rejected").alias("rejected"))
               .where(~alike).groupBy(F.col("pair_id").alias("parted")).agg(F.min("turn").alias("parts_at")))
    rows = held.join(parting, F.col("pair_id").eqNullSafe(F.col("parted")), "left")
    shared = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    sides = F.filter(F.array(F.when(F.col("chosen"), F.lit("chosen")), F.when(F.col("rejected"), F.lit("rejected"))),
                     lambda s: s.isNotNull())
    opening = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"))
    trained = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    return (rows.withColumn("part", F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(sides)))
            .select("pair_id", "part", F.when(F.col("turn") != LAST, F.col("turn")).alias("turn"), "role",
                    F.concat(opening, F.col("text"), F.lit("<|end|>\n")).alias("rendered"),
                    F.when(trained, F.length(opening)).alias("loss_start"),
                    F.when(trained, F.length(opening) + F.length("text") + F.length(F.lit("<|end|>"))).alias("loss_end")))
