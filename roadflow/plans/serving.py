"""The dashboard and the live map on the serving tables that streams fill from the mixed feed.

Below one root folder lie the serving tables, the raw archive and the checkpoints, so a
repeated run goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import as_instant, as_interval, to_local, ts_lit
from roadflow.operators import decode, incidents, signs, speed
from roadflow.plans import feeds
from roadflow.schemas import ENVELOPE
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.feeds import read_feed
from roadflow.sources.tables import table_path
from roadflow.streaming import archive, ingest, live_map
from roadflow.streaming.stored_files import StoredTable

OVERVIEW_AS_OF = "2025-01-06T15:59:59Z"
ARCHIVE_COLUMNS = "seq bigint, archived_at timestamp, payload string, topic string, ingest_date date"
DECODERS = {"incidents": decode.decode_incidents, "speed_bands": decode.decode_speed_bands,
            "cameras": decode.decode_cameras, "signs": decode.decode_signs}


def serving_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """One of the tables that `run_ingest` fills; all but the cameras are stored by day."""
    schema = DECODERS[name](spark.createDataFrame([], ENVELOPE)).schema
    path = ingest.IngestTargets(root).table(name)
    if name == "cameras":
        return StoredTable(spark, path, schema)
    return StoredTable(spark, path, schema.add("part", "string"), ("part",))


# ---- small files

def fill_feed_tables(feed: DataFrame, root: str) -> None:
    """Bring the four serving tables and the raw archive up to date with a feed stream."""
    ingest.await_all([*ingest.run_ingest(feed, ingest.IngestTargets(root)),
                      archive.archive_feed(feed, f"{root}/archive", f"{root}/checkpoints/archive")])


def merge_feed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of the archive and the serving tables; one row per table says what it holds afterwards."""
    tables = {"archive": StoredTable(spark, f"{root}/archive", ARCHIVE_COLUMNS, ("topic", "ingest_date"), "json",
                                     archive.JSON_ARCHIVE)}
    tables |= {name: serving_table(spark, root, name) for name in ingest.INGEST_TARGETS}
    report = []
    for name, table in tables.items():
        before = table.files().count()
        table.merge()
        held = table.read().agg(F.count("*"), F.min("seq"), F.max("seq")).first()
        report.append((name, *held, before, table.files().count()))
    return spark.createDataFrame(report, "table_name string, row_count bigint, first_seq bigint, last_seq bigint,"
                                         " files_before bigint, files_after bigint")


# ---- the live map

def live_map_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What the live map shows after the feed: newest speed band per link, frame per camera and message per sign."""
    ensure_utc(spark)
    root = root or fresh_work_dir(spark, "live_map")
    ingest.await_all([live_map.start_live_map(read_feed(spark, "parquet", table_path(data_dir, "feed_envelope")), root)])
    return live_map.live_map(spark, root)


LIVE_MAP_STREAM_SQL = f"""
WITH items AS (
  SELECT 'speedbands' AS layer, link_id AS item_id, ingested_at AS updated_at, seq, start_lat AS latitude,
         start_lon AS longitude, CAST(speed_band AS VARCHAR) AS value FROM ({feeds.INGEST_SPEED_BAND_FEED_SQL})
  UNION ALL SELECT 'images', camera_id, captured_at, seq, latitude, longitude, image_url FROM ({feeds.INGEST_CAMERA_FEED_SQL})
  UNION ALL SELECT 'vms', equipment_id, ingested_at, seq, latitude, longitude, message FROM ({feeds.INGEST_SIGN_FEED_SQL}))
SELECT * FROM items
QUALIFY row_number() OVER (PARTITION BY layer, item_id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
"""


# ---- the overview

def _card(rows: DataFrame, card: str, **columns: Column) -> DataFrame:
    kinds = {"item": "string", "local_time": "timestamp_ntz", "latitude": "double", "longitude": "double", "value": "double"}
    return rows.select(F.lit(card).alias("card"), *[columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])


def _as_log(rows: DataFrame) -> DataFrame:
    """Serving rows in the archive's form: the ingest time as stamp, speeds and coordinates as text."""
    texts = {"minimum_speed": "min_speed", "maximum_speed": "max_speed", **{c: c for c in (
        "start_lon", "start_lat", "end_lon", "end_lat")}}
    stamp = F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss")
    return rows.withColumns({"logged_at": stamp} | {new: F.col(c).cast("string") for new, c in texts.items() if c in rows.columns})


def overview_cards(spark: SparkSession, root: str, as_of=OVERVIEW_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every card of the overview dashboard, from the serving tables alone: card, item, local_time, latitude, longitude, value."""
    reports, bands, shown = (serving_table(spark, root, n).read() for n in ("incidents", "speed_bands", "signs"))
    bands = _as_log(bands)
    jams = speed.jam_summary(bands, as_of, tz=tz)
    c = F.col
    cards = [
        _card(incidents.incident_count_today(reports, as_of, tz), "incident_count_today", value=c("incident_count")),
        _card(incidents.incident_timeline_today(reports, as_of, tz), "incident_timeline_today",
              local_time=c("incident_datetime"), value=c("incident_count")),
        _card(incidents.incident_types_today(reports, as_of, tz), "incident_types_today", item=c("type"), value=c("incident_count")),
        _card(incidents.incident_hotspots(reports, as_of, tz=tz), "incident_hotspots", latitude=c("latitude"),
              longitude=c("longitude"), value=c("incident_density")),
        _card(jams.select(F.stack(F.lit(2), F.lit("jam_count"), c("jam_count").cast("double"), F.lit("avg_speed"), c("avg_speed"))
                          .alias("item", "value")), "jam_summary", item=c("item"), value=c("value")),
        _card(speed.speed_trend(bands, as_of, tz), "speed_trend", local_time=to_local(c("ingested_at"), tz), value=c("average_speed")),
        _card(speed.road_speed_ranking(bands, as_of, tz), "road_speed_ranking", item=c("road_name"), value=c("average_speed")),
        _card(signs.recent_sign_messages(_as_log(shown), tz=tz), "recent_sign_messages", local_time=c("local_time"),
              item=c("message"), value=c("rank")),
    ]
    out = cards[0]
    for card in cards[1:]:
        out = out.unionByName(card)
    return out


def overview_from_feed(spark: SparkSession, data_dir: str, as_of=OVERVIEW_AS_OF, keep="2 days", tz: str = DEFAULT_TZ,
                       root: str | None = None) -> DataFrame:
    """Ingest the feed up to `as_of`, purge rows older than `keep` and answer all cards of the overview."""
    ensure_utc(spark)
    root = root or fresh_work_dir(spark, "overview")
    feed = read_feed(spark, "parquet", table_path(data_dir, "feed_envelope")).where(F.col("arrived_at") <= ts_lit(as_instant(as_of)))
    names = ("incidents", "speed_bands", "signs")
    ingest.await_all(ingest.run_ingest(feed, ingest.IngestTargets(root), tz, only=names))
    for name in names:
        serving_table(spark, root, name).purge("ingested_at", as_instant(as_of) - as_interval(keep))
    return overview_cards(spark, root, as_of, tz)


def _kept(sql: str) -> str:
    early = sql.replace("FROM feed_envelope WHERE", "FROM feed_envelope WHERE timezone('UTC', arrived_at) <= TIMESTAMP '2025-01-06 15:59:59' AND")
    return f"(SELECT * FROM ({early}) WHERE ingested_at >= TIMESTAMP '2025-01-04 15:59:59')"


OVERVIEW_FROM_FEED_SQL = f"""
WITH i AS (SELECT * FROM {_kept(feeds.INGEST_INCIDENT_FEED_SQL)} WHERE CAST(occurred_at AS DATE) = DATE '2025-01-06'),
b AS (SELECT *, (min_speed + max_speed) / 2.0 AS middle FROM {_kept(feeds.INGEST_SPEED_BAND_FEED_SQL)}
      WHERE CAST(ingested_at + INTERVAL 8 HOUR AS DATE) = DATE '2025-01-06'),
s AS (SELECT *, row_number() OVER (ORDER BY ingested_at DESC, equipment_id NULLS LAST, message) AS rank
      FROM {_kept(feeds.INGEST_SIGN_FEED_SQL)}),
cards AS (
  SELECT 'incident_count_today' AS card, NULL AS item, CAST(NULL AS TIMESTAMP) AS local_time, CAST(NULL AS DOUBLE) AS latitude,
         CAST(NULL AS DOUBLE) AS longitude, CAST(count(*) AS DOUBLE) AS value FROM i
  UNION ALL SELECT 'incident_timeline_today', NULL, occurred_at, NULL, NULL, count(*) FROM i GROUP BY occurred_at
  UNION ALL SELECT 'incident_types_today', type, NULL, NULL, NULL, count(*) FROM i GROUP BY type
  UNION ALL (SELECT 'incident_hotspots', NULL, NULL, latitude, longitude, count(*) FROM i
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude HAVING count(*) >= 2
             ORDER BY count(*) DESC, latitude, longitude LIMIT 500)
  UNION ALL SELECT 'jam_summary', 'jam_count', NULL, NULL, NULL, count(*) FROM b WHERE speed_band < 3
  UNION ALL SELECT 'jam_summary', 'avg_speed', NULL, NULL, NULL, avg(middle) FROM b WHERE speed_band < 3
  UNION ALL SELECT 'speed_trend', NULL, ingested_at + INTERVAL 8 HOUR, NULL, NULL, avg(max_speed) FROM b GROUP BY ingested_at
  UNION ALL SELECT 'road_speed_ranking', road_name, NULL, NULL, NULL, avg(middle) FROM b GROUP BY road_name
  UNION ALL SELECT 'recent_sign_messages', message, ingested_at + INTERVAL 8 HOUR, NULL, NULL, rank FROM s WHERE rank <= 10)
SELECT * FROM cards
"""
