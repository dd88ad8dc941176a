"""From raw documents to a token-ready corpus, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` writes it as Parquet and gives it to the next.
All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import bpe, exact_copies, languages, mixture, similar_texts
from roadflow.session import fresh_work_dir
from roadflow.sources.tables import table_path


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; their missing language labels are filled in.

    Languages are learnt from the labelled documents.  Without any, none can be told apart and all documents stay.
    """
    samples = languages.learn(docs)
    if not samples:
        return docs
    found = languages.identify(docs, samples).where(F.col("lang_pred") != languages.UNKNOWN)
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return similar_texts.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more; documents of the smallest are repeated."""
    return mixture.sample(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their decoding."""
    return bpe.encode(docs)


STAGES = [
    ("language", identified),
    ("exact copies", without_exact_copies),
    ("near duplicates", without_near_duplicates),
    ("mixture", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        folder = fresh_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
