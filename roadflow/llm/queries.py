"""The text operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (bpe, exact_copies, languages, licences, mixture, nearest, packing, personal_data,
                          repeated_passages, similar_texts)
from roadflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_copies.copy_groups(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoding."""
    return bpe.encode(_table(spark, data_dir, "documents"), digests=True)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licences.find_licences(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, disguised ones too."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; the others are held out to judge it."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    samples = languages.learn(docs.where(~held_out))
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    return languages.identify(texts, samples).select("row.doc_id", "row.held_out", "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take every document for a mixture that lifts small sources, languages and topics."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixture.mix(docs).drop("row")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar_texts.similar_groups(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth embedding."""
    return nearest.top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes that occur elsewhere, and how much of it they were.

    Passages end at any byte; a letter that is cut in two shows as a replacement character in the remaining text.
    """
    found = repeated_passages.remove_repeated(_table(spark, data_dir, "documents"))
    return found.select(*[c for c in found.columns if c != "kept"],
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in as few 1024-token training sequences as possible."""
    return packing.pack(_table(spark, data_dir, "documents"), digests=True)
