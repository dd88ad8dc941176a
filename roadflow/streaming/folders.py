"""Folders that streams write, one for each epoch (micro-batch)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def epoch_folders(spark: SparkSession, path: str, prefix: str, before: int, since: int = 0) -> list[str]:
    """Folders of the epochs `since` (inclusive) to `before` (exclusive) below `path`, in order; none if it is missing."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jvm_path)]
    return sorted(f"{path}/{n}" for n in names if n.startswith(prefix) and since <= int(n[len(prefix):]) < before)


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders of the epochs below `path` whose writing has ended, in order."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f for f in epoch_folders(spark, path, prefix, 1 << 62) if fs.exists(hadoop(f"{f}/_SUCCESS"))]
