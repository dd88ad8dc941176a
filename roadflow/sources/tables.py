"""Reading the stored tables of a data folder.

Each table is one Parquet dataset `<data_dir>/<name>.parquet`.  Known tables
are read with their declared schema, so no inference pass runs and a missing
required column can be reported before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema.

    `required` names columns that must exist in the stored files; a missing one
    raises instead of silently reading as nulls.
    """
    path = table_path(data_dir, name)
    if required:
        stored = set(spark.read.parquet(path).columns)
        missing = [c for c in required if c not in stored]
        if missing:
            raise ValueError(f"{name}: missing required column(s) {missing}")
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
