"""Merging and purging stored tables while streams go on writing, on small made-up rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from roadflow.streaming.stored_files import StoredTable

SCHEMA = "n long, at timestamp, part string"


def append(spark, path, epoch, rows):
    (spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("epoch", F.lit(epoch))
     .write.mode("append").partitionBy("part", "epoch").parquet(path))


def day(d):
    return datetime(2025, 1, d, tzinfo=timezone.utc)


@pytest.fixture()
def table(spark, scratch):
    path = f"{scratch}/table"
    for epoch in range(3):
        append(spark, path, epoch, [(10 * epoch + d, day(d) if d != 4 else None, f"day {d}") for d in range(1, 5)])
    append(spark, path, 3, [(7, day(1), "day 2"), (7, day(1), "day 2")])
    return StoredTable(spark, path, SCHEMA, ("part",))


def numbers(table):
    return sorted(r.n for r in table.read().collect())


def test_merging_keeps_every_row_once(spark, table):
    before, files = numbers(table), table.files().count()
    table.merge()
    assert numbers(table) == before and len(before) == 14
    assert table.files().count() == 4 < files
    runs = table._runs()
    table.merge()
    assert table._runs() == runs
    append(spark, table.path, 4, [(99, day(3), "day 3")])
    assert numbers(table) == [*before, 99]
    table.merge()
    assert numbers(table) == [*before, 99] and table.files().count() == 4
    assert {(r.n, r.part) for r in table.read().collect()} >= {(99, "day 3"), (7, "day 2"), (24, "day 4")}


def test_an_interrupted_merge_changes_nothing_and_can_be_repeated(table, monkeypatch):
    before, files = numbers(table), table.files().count()

    def stop(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr("pyspark.sql.DataFrame.coalesce", stop)
        m.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", stop)
        with pytest.raises(RuntimeError):
            table.merge()
    assert numbers(table) == before and table.files().count() == files
    table.merge()
    assert numbers(table) == before and table.files().count() == 4


def test_purging_removes_old_rows_and_leaves_other_files_alone(table):
    def untouched():
        return {r.path for r in table.files().collect() if "day%203" in r.path or "day 3" in r.path}

    kept = untouched()
    table.purge("at", day(2))
    assert numbers(table) == [2, 3, 4, 12, 13, 14, 22, 23, 24]
    assert kept and untouched() == kept
    table.purge("at", day(9))
    assert numbers(table) == [4, 14, 24]
    table.merge()
    assert numbers(table) == [4, 14, 24]
