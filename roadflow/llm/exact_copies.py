"""Exact duplicates by two-pass Bloom filtering.

The first pass sets bits of a Bloom filter from every text's hash and keeps the
bits that were hit more than once.  The second pass looks each text up: when one
of its bits was hit only once, no other text equals it, and the row passes
straight through without a shuffle.  Only the remaining rows are grouped, by
their SHA-256.

The filter's size follows the number of rows up to `max_bits`; beyond that it
fills up, which sends more rows to the exact grouping but never changes the
result.  Texts are equal when identical after lower-casing A-Z; null counts as
empty.  Of equal texts the row with the largest id stays (null ids count as
smallest, and of rows that share id and text one stays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import ascii_lower, packed
from roadflow.session import checkpoint_root

BITS_PER_ROW = 16
MAX_BITS = 1 << 28  # 32 MB of bitmaps, the most that is ever broadcast


def _filter_bits(rows: int, max_bits: int) -> int:
    return min(max_bits, max(1 << 15, 1 << (BITS_PER_ROW * rows - 1).bit_length()))


def _bit_is_set(bitmap: Column, cell: Column) -> Column:
    position = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def mark_repeated(rows: DataFrame, key: Column, keys: DataFrame, count: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Add `maybe` to `rows`: false only if no other row has the same key.

    `keys` holds the same keys as `rows`, about `count` of them, and may be a cheaper way to them.
    """
    return _marked(rows, key, keys, key, count, max_bits, 2)


def mark_known(rows: DataFrame, key: Column, keys: DataFrame, known: Column, count: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Add `maybe` to `rows`: false only if `key` is not among the `count` values of `known` in `keys`."""
    return _marked(rows, key, keys, known, count, max_bits, 1)


def _marked(rows: DataFrame, key: Column, keys: DataFrame, known: Column, count: int, max_bits: int, least: int) -> DataFrame:
    """Add `maybe` to `rows`: whether both cells of `key` are cells of at least `least` of the keys."""
    bits = _filter_bits(count, max_bits)
    cells, filled = ([F.pmod(k, F.lit(bits)), F.pmod(F.xxhash64(k), F.lit(bits))] for k in (key, known))
    held = (keys.select(F.explode(F.array_distinct(F.array(*filled))).alias("cell"))
            .groupBy("cell").count().where(F.col("count") >= least))
    bitmaps = F.broadcast(held.groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
                          .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")))
    out = rows.withColumns({"cell0": cells[0], "cell1": cells[1]})
    for i in (0, 1):
        side = bitmaps.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"bitmap{i}"))
        out = out.join(side, F.bitmap_bucket_number(f"cell{i}") == F.col(f"bucket{i}"), "left")
    hit = [_bit_is_set(F.col(f"bitmap{i}"), F.col(f"cell{i}")) for i in (0, 1)]
    return out.select(*rows.columns, (hit[0] & hit[1]).alias("maybe"))


def _grouped(docs: DataFrame, payload: Column, text: str, doc_id: str, max_bits: int) -> DataFrame:
    """Columns row, doc_id, keep_id, group_size, kept, text_sha256; one row per input row."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(payload, F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    marked = mark_repeated(rows, F.xxhash64(F.lower(F.coalesce("text", F.lit("")))), rows, rows.count(), max_bits)
    digest = F.sha2(F.encode(ascii_lower(F.col("text")), "UTF-8"), 256).alias("text_sha256")
    single = marked.where("not maybe").select(
        "row", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest)
    # The checkpoint fixes each row's number, which tells rows with the same id and text apart.
    several = marked.where("maybe").select(
        "row", "doc_id", digest, F.monotonically_increasing_id().alias("place")).checkpoint()
    groups = several.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "place")).alias("best"),
                                                F.count("*").alias("group_size"))
    several = several.join(groups, "text_sha256").select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("best.place")).alias("kept"), "text_sha256")
    return single.unionByName(several)


def copy_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text)."""
    return _grouped(docs, F.struct(F.lit(0)).alias("row"), text, doc_id, max_bits).drop("row")


def drop_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs`, with its own columns, that stay when equal texts are reduced to one."""
    return _grouped(docs, packed(docs), text, doc_id, max_bits).where("kept").select("row.*")
