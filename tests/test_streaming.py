"""Streams give the batch result for any split into micro-batches and across restarts."""

import os

from pyspark.sql import functions as F

from testdata import data_dir
from roadflow.plans import feeds, nightly
from roadflow.sources.feeds import read_feed
from roadflow.sources.tables import read_table
from roadflow.streaming import archive, ingest


def _split_feed(spark, folder, parts):
    """Write the stored feed as `parts` files in offset order; returns their folders."""
    env = read_table(spark, data_dir("sf0.001"), "feed_envelope")
    bounds = env.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        env.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)).coalesce(1) \
            .write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _stage(src, paths):
    """Expose the given part folders under one stream source folder, in order."""
    for p in paths:
        name = os.path.basename(p)
        target = os.path.join(src, name + ".parquet")
        files = [f for f in os.listdir(p) if f.endswith(".parquet")]
        os.link(os.path.join(p, files[0]), target)


def test_ingest_survives_splits_and_restarts(spark, scratch):
    parts = _split_feed(spark, os.path.join(scratch, "parts"), 4)
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    targets = ingest.IngestTargets(os.path.join(scratch, "out"))
    # first run sees half of the feed, one file per micro-batch; the restart sees the rest
    for chunk in (parts[:2], parts[2:]):
        _stage(src, chunk)
        env = read_feed(spark, "parquet", src, options={"maxFilesPerTrigger": 1})
        ingest.await_all(ingest.run_ingest(env, targets))
    for name, cols in feeds.COLUMNS.items():
        want = _rows(feeds.decoded_batch(spark, data_dir("sf0.001"), name), cols)
        got = _rows(ingest.read_serving_table(spark, targets.table(name)), cols)
        assert got == want, name


def test_first_ever_dedup_in_one_batch_and_many(spark, scratch):
    parts = _split_feed(spark, os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    _stage(src, parts)
    targets = ingest.IngestTargets(os.path.join(scratch, "out"))
    env = read_feed(spark, "parquet", src, options={"maxFilesPerTrigger": 1})
    ingest.await_all(ingest.run_ingest(env, targets, only=("speed_bands", "signs"), period_seconds=None))
    for name in ("speed_bands", "signs"):
        want = _rows(feeds.decoded_batch(spark, data_dir("sf0.001"), name, period_seconds=None), feeds.COLUMNS[name])
        got = _rows(ingest.read_serving_table(spark, targets.table(name)), feeds.COLUMNS[name])
        assert got == want


def test_archive_keeps_every_record_once_across_restart(spark, scratch):
    parts = _split_feed(spark, os.path.join(scratch, "parts"), 2)
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    out, chk = os.path.join(scratch, "archive"), os.path.join(scratch, "chk")
    for chunk in (parts[:1], parts[1:]):
        _stage(src, chunk)
        env = read_feed(spark, "parquet", src, options={"maxFilesPerTrigger": 1})
        ingest.await_all([archive.archive_feed(env, out, chk)])
    got = spark.read.schema("seq BIGINT, payload STRING, topic STRING, ingest_date DATE").json(out)
    env = read_table(spark, data_dir("sf0.001"), "feed_envelope").where(F.col("topic").isin(*archive.ARCHIVED_TOPICS))
    assert _rows(got, ["seq", "topic", "payload"]) == _rows(env, ["seq", "topic", "value"])


def test_nightly_run_continues_its_archive(spark, scratch):
    parts = _split_feed(spark, os.path.join(scratch, "parts"), 2)
    src, root = os.path.join(scratch, "source"), os.path.join(scratch, "nightly")
    os.makedirs(src)
    moments = ("2024-12-31T15:00:00Z", nightly.RUN_AT)
    for chunk, as_of in zip((parts[:1], parts[1:]), moments):
        _stage(src, chunk)
        nightly.nightly_run(read_feed(spark, "parquet", src), root, as_of)
    once = nightly.nightly_run_from_feed(spark, data_dir("sf0.001"), root=os.path.join(scratch, "once"))
    assert _rows(nightly.stored_profile(spark, root), once.columns) == _rows(once, once.columns)
    assert nightly.stored_profile(spark, root, moments[0]).where(F.year("recorded_at") == 2025).isEmpty()
    start, end = "2025-01-05 16:00:00", "2025-01-06 15:00:00"
    today = read_table(spark, data_dir("sf0.001"), "feed_envelope").where(F.col("topic") == "traffic_incidents")
    today = today.where((F.col("arrived_at") >= F.lit(start).cast("timestamp")) & (F.col("arrived_at") <= F.lit(end).cast("timestamp")))
    assert [(str(r.date), r.result) for r in nightly.stored_reports(spark, root).collect()] == [("2025-01-06", today.count())]


def test_nightly_run_without_speed_bands(spark, scratch):
    # a made-up feed with one broken incident record
    schema = "seq bigint, topic string, value string, arrived_at timestamp"
    row = spark.createDataFrame([(1, "traffic_incidents", "{", "2025-01-06 01:00:00")], schema.replace("timestamp", "string"))
    row.withColumn("arrived_at", F.col("arrived_at").cast("timestamp")).write.parquet(os.path.join(scratch, "feed"))
    root = os.path.join(scratch, "nightly")
    nightly.nightly_run(read_feed(spark, "parquet", os.path.join(scratch, "feed")), root)
    assert nightly.stored_profile(spark, root).count() == 0
    assert [r.result for r in nightly.stored_reports(spark, root).collect()] == [1]


def test_hourly_windows_are_final_and_exact_across_restart(spark, scratch):
    from roadflow.streaming import aggregates

    parts = _split_feed(spark, os.path.join(scratch, "parts"), 4)
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    root = os.path.join(scratch, "hourly")
    for chunk in (parts[:2], parts[2:]):
        _stage(src, chunk)
        env = read_feed(spark, "parquet", src, options={"maxFilesPerTrigger": 1})
        ingest.await_all([aggregates.start_new_incident_windows(env, root)])
    want = _rows(feeds.incident_counts_hourly_stream(spark, data_dir("sf0.001")),
                 ["window_start", "type", "new_incidents"])
    got_all = _rows(aggregates.emitted_windows(spark, root, include_open=True), ["window_start", "type", "new_incidents"])
    assert got_all == want
    final = aggregates.emitted_windows(spark, root).collect()
    keys = [(r.window_start, r.type) for r in final]
    assert len(keys) == len(set(keys)) and len(final) > 0


def test_running_totals_survive_splits_and_restarts(spark, scratch):
    from roadflow.streaming import aggregates

    parts = _split_feed(spark, os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    jam = aggregates.jam_totals(os.path.join(scratch, "jam"))
    prof = aggregates.profile_totals(os.path.join(scratch, "prof"))

    def both(rows, epoch):
        jam.update(rows, epoch)
        prof.update(rows, epoch)

    for chunk in (parts[:1], parts[1:]):
        _stage(src, chunk)
        env = read_feed(spark, "parquet", src, options={"maxFilesPerTrigger": 1})
        dedup = ingest.speed_band_stream(env)
        ingest.await_all([ingest.write_first_sightings(dedup, os.path.join(scratch, "t"),
                                                       os.path.join(scratch, "c"), on_fresh=both)])
    bands = feeds.decoded_batch(spark, data_dir("sf0.001"), "speed_bands")
    cols = ["local_date", "jam_count", "avg_speed"]
    got = _rows(aggregates.jam_summary_result(jam.latest(spark, "")), cols)
    want = _rows(aggregates.jam_summary_by_day(bands), cols)
    assert [(a, b, round(c or 0, 9)) for a, b, c in got] == [(a, b, round(c or 0, 9)) for a, b, c in want]
    pcols = ["road_name", "hour_of_day", "rounded_speedband", "speedband_description"]
    assert _rows(aggregates.profile_result(prof.latest(spark, "")), pcols) == \
        _rows(aggregates.profile_by_hour(bands), pcols)


def test_offsets_compare_within_their_partition(spark, scratch):
    # a made-up two-partition feed: offsets restart in each partition, keys stay in one partition
    base = "2025-01-01 00:00:{:02d}"
    rows = []
    for part, link in ((0, "L0"), (1, "L1")):
        for off in range(3):
            value = ('{"LinkID": "%s", "RoadName": "R", "SpeedBand": %d, "MinimumSpeed": "10", '
                     '"MaximumSpeed": "19"}' % (link, off + 1))
            rows.append((off, "traffic_speedbands", value, base.format(off), part))
    first = [r for r in rows if r[0] < 2]
    later = [r for r in rows if r[0] >= 2]
    schema = "seq bigint, topic string, value string, arrived_at string, partition int"
    src = os.path.join(scratch, "src")
    targets = ingest.IngestTargets(os.path.join(scratch, "out"))
    for i, chunk in enumerate((first, later)):
        (spark.createDataFrame(chunk, schema).withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
         .coalesce(1).write.parquet(os.path.join(src, f"b{i}")))
        env = spark.readStream.schema("seq bigint, topic string, value string, arrived_at timestamp, partition int") \
            .parquet(os.path.join(src, "*"))
        ingest.await_all(ingest.run_ingest(env, targets, only=("speed_bands",), period_seconds=None))
    got = sorted((r.link_id, r.seq, r.speed_band) for r in ingest.read_serving_table(spark, targets.table("speed_bands")).collect())
    assert got == [("L0", 0, 1), ("L1", 0, 1)]


def test_nothing_is_lost_between_batches(spark, scratch):
    # a made-up feed without signs: the second batch brings a new key in both partitions and a record four hours late
    value = '{"LinkID": "%s", "RoadName": "R", "SpeedBand": 1, "MinimumSpeed": "10", "MaximumSpeed": "19"}'
    first = [(0, value % "A", "2025-01-01 10:00:00.123456", 0), (5, value % "B", "2025-01-01 10:00:01", 1)]
    later = [(1, value % "C", "2025-01-01 10:00:02", 0), (6, value % "C", "2025-01-01 10:00:03", 1),
             (7, value % "D", "2025-01-01 06:00:00", 1), (8, value % "A", "2025-01-01 10:00:04", 1)]
    src, targets = os.path.join(scratch, "src"), ingest.IngestTargets(os.path.join(scratch, "out"))
    schema = "seq bigint, topic string, value string, arrived_at timestamp, partition int"
    for i, chunk in enumerate((first, later)):
        rows = [(seq, "traffic_speedbands", v, at, part) for seq, v, at, part in chunk]
        (spark.createDataFrame(rows, schema.replace("timestamp", "string"))
         .withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
         .coalesce(1).write.parquet(os.path.join(src, f"b{i}")))
        env = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        ingest.await_all(ingest.run_ingest(env, targets, only=("speed_bands", "signs")))
    got = ingest.read_serving_table(spark, targets.table("speed_bands")).collect()
    assert sorted((r.link_id, r.seq) for r in got) == [("A", 0), ("B", 5), ("C", 1), ("D", 7)]
    assert ingest.read_serving_table(spark, targets.table("signs")).count() == 0


def test_records_days_late_are_looked_up_in_their_own_day(spark, scratch):
    # a made-up feed: each batch is a day, the last one repeats and completes polls of the first
    value = '{"LinkID": "%s", "RoadName": "R", "SpeedBand": 1, "MinimumSpeed": "10", "MaximumSpeed": "19"}'
    batches = [[("A", "2025-01-01 10:00:01"), ("A", "2025-01-01 10:05:00")], [("A", "2025-01-02 10:00:00")],
               [("A", "2025-01-03 10:00:00"), ("A", "2025-01-01 10:00:59"), ("B", "2025-01-01 10:01:00"), ("B", "2025-01-01 10:02:00")]]
    src, targets, seq = os.path.join(scratch, "src"), ingest.IngestTargets(os.path.join(scratch, "out")), 0
    schema = "seq bigint, topic string, value string, arrived_at timestamp"
    for i, batch in enumerate(batches):
        rows = [(seq + j, "traffic_speedbands", value % link, at) for j, (link, at) in enumerate(batch)]
        seq += len(rows)
        (spark.createDataFrame(rows, schema.replace("timestamp", "string"))
         .withColumn("arrived_at", F.col("arrived_at").cast("timestamp")).coalesce(1).write.parquet(os.path.join(src, f"b{i}")))
        ingest.await_all(ingest.run_ingest(spark.readStream.schema(schema).parquet(os.path.join(src, "*")), targets,
                                           only=("speed_bands",)))
    got = ingest.read_serving_table(spark, targets.table("speed_bands")).collect()
    assert sorted((r.link_id, r.seq) for r in got) == [("A", 0), ("A", 1), ("A", 2), ("A", 3), ("B", 5)]
    days = sorted(os.listdir(targets.table("speed_bands")))
    assert [d for d in days if d.startswith("part=2")] == [f"part=2025-01-0{d}" for d in (1, 2, 3)]
    assert not os.path.exists(os.path.join(targets.checkpoint("speed_bands"), "stream", "state"))
