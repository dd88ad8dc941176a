"""Merging and purging the stored tables of running streams.

Streams leave many small files and only ever add to their folders.  Changes to what is
stored are therefore kept beside a table, in `<table>_changes`: each run writes the rows
that replace those of some files and then, as its last step, the list of these files.
Only runs with a complete list count.  Readers leave the listed files out and read the
rows in their place, so at any time they see every row exactly once; an interrupted run
changes nothing and can be repeated; the streams need not know.  Nothing is deleted here:
streams that keep first sightings still look for seen keys in the listed files.  One run at
a time may change a table.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.timefns import as_instant, ts_lit
from roadflow.streaming.folders import complete_folders, epoch_folders

FILE_BYTES = 128 << 20


def _same_slashes(path: Column) -> Column:
    return F.regexp_replace(path, r"^(\w+):/+", "$1:/")


def _own_file() -> Column:
    """The file of a row, spelt as file listings do: not URL-encoded, with one slash after the scheme."""
    return _same_slashes(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


@dataclass
class StoredTable:
    """A table that a stream writes to `path`.  `schema` holds all columns to read; those in `parts` are folder levels that
    merged files keep apart."""
    spark: SparkSession
    path: str
    schema: str | T.StructType
    parts: tuple[str, ...] = ()
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def _runs(self) -> list[str]:
        return complete_folders(self.spark, f"{self.path}_changes/replaced", "run=")

    def files(self) -> DataFrame:
        """The data files that readers read now: root, path, length and part (the text of the folder levels `parts`)."""
        runs = self._runs()
        found = None
        for root in [self.path, *[r.replace("_changes/replaced/", "_changes/rows/") for r in runs]]:
            listed = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
                      .select(F.lit(root).alias("root"), "path", "length", self._part(F.col("path")).alias("part")))
            found = listed if found is None else found.unionByName(listed)
        return found.join(self.spark.read.schema("path string").parquet(*runs), "path", "left_anti") if runs else found

    def _part(self, path: Column) -> Column:
        return F.concat_ws("/", *[F.regexp_extract(path, f"/({p}=[^/]*)/", 1) for p in self.parts], F.lit(""))

    def _rows(self, files: DataFrame) -> DataFrame:
        """The rows of some files, with their part and file."""
        paths = defaultdict(list)
        for r in files.select("root", "path").collect():  # names only, which Spark lists on the driver as well
            paths[r.root].append(r.path)
        names = self.spark.createDataFrame([], self.schema).columns
        rows = None
        for root, own in paths.items():
            read = self.spark.read.format(self.fmt).schema(self.schema).options(**self.options).option("basePath", root).load(own)
            read = read.select(*names, self._part(_own_file()).alias("_part"), _own_file().alias("_file"))
            rows = read if rows is None else rows.unionByName(read)
        if rows is None:
            rows = self.spark.createDataFrame([], self.schema).withColumns({"_part": F.lit(""), "_file": F.lit("")})
        return rows

    def read(self) -> DataFrame:
        return self._rows(self.files()).drop("_part", "_file")

    def _replace(self, files: DataFrame, rows: DataFrame) -> None:
        """Store `rows` in place of the rows of `files`, about `FILE_BYTES` a file."""
        changes = f"{self.path}_changes"
        run = f"run={len(epoch_folders(self.spark, f'{changes}/rows', 'run=', 1 << 62)) + 1:06d}"
        wanted = files.groupBy(F.col("part").alias("_of")).agg(F.greatest(F.lit(1), F.floor(F.sum("length") / FILE_BYTES)).alias("_files"))
        columns = [c for c in rows.columns if c not in ("_part", "_file")]
        share = F.pmod(F.xxhash64(*columns), F.coalesce("_files", F.lit(1))).alias("_share")
        dealt = (rows.join(wanted, F.col("_part") == F.col("_of"), "left").select(*columns, "_part", share)
                 .repartition("_part", "_share").select(*columns))
        dealt.write.format(self.fmt).options(**self.options).partitionBy(*self.parts).save(f"{changes}/rows/{run}")
        files.select("path").coalesce(1).write.parquet(f"{changes}/replaced/{run}")

    def merge(self) -> None:
        """Merge the files of every part that has more than one for each begun `FILE_BYTES`."""
        files = self.files()
        allowed = F.greatest(F.lit(1), F.ceil(F.sum("length") / FILE_BYTES))
        crowded = files.groupBy("part").agg(F.count("*").alias("n"), allowed.alias("allowed")).where("n > allowed")
        small = files.join(crowded.select("part"), "part", "left_semi").persist()
        try:
            if not small.isEmpty():
                self._replace(small, self._rows(small))
        finally:
            small.unpersist()

    def purge(self, time: str, before) -> None:
        """Remove the rows with a time before the given moment.  Files without such rows are left alone; those with no
        others are dropped whole."""
        old = F.col(time) < ts_lit(as_instant(before))
        files = self.files()
        held = self._rows(files).where(old).select("_file").distinct()
        hit = files.join(held, _same_slashes(F.col("path")) == F.col("_file"), "left_semi").persist()
        try:
            if not hit.isEmpty():
                self._replace(hit, self._rows(hit).where(~F.coalesce(old, F.lit(False))))
        finally:
            hit.unpersist()
