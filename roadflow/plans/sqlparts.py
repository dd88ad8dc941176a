"""Shared DuckDB SQL fragments for the reference SQL of each query.

The reference SQL states each query's result independently of the Spark
code and is used by the test-suite to check it.  Instants are naive UTC
TIMESTAMPs in DuckDB; local city time is UTC+8.
"""


def readable(col: str) -> str:
    """A naive UTC ISO stamp text as TIMESTAMP, or NULL when unreadable."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
            f"THEN try_cast({col} AS TIMESTAMP) END)")


def local(ts: str) -> str:
    return f"({ts} + INTERVAL 8 HOUR)"


def speed(col: str) -> str:
    """km/h text read as a decimal truncated toward zero."""
    return f"CAST(trunc(try_cast({col} AS DECIMAL(38,9))) AS INTEGER)"


def deg(col: str) -> str:
    return f"try_cast({col} AS DOUBLE)"


def label(x: str) -> str:
    return (f"CASE WHEN {x} IN (1, 2) THEN 'Heavy congestion' WHEN {x} IN (3, 4) THEN 'Moderate congestion' "
            f"WHEN {x} IN (5, 6) THEN 'Light to moderate congestion' WHEN {x} IN (7, 8) THEN 'Light congestion' "
            f"ELSE 'Unknown' END")


# Distinct typed speed readings.
READINGS = f"""
  SELECT DISTINCT *, {readable('logged_at')} AS ts FROM speedband_log WHERE {readable('logged_at')} IS NOT NULL
"""


def readings_cte() -> str:
    return f"""readings AS (
  SELECT r.*, {speed('minimum_speed')} AS min_speed, {speed('maximum_speed')} AS max_speed,
         {deg('start_lon')} AS slon, {deg('start_lat')} AS slat, {deg('end_lon')} AS elon, {deg('end_lat')} AS elat
  FROM ({READINGS}) r)"""


LATEST_ORDER = ("ts DESC NULLS LAST, speed_band ASC NULLS LAST, road_category ASC NULLS LAST, "
                "minimum_speed ASC NULLS LAST, maximum_speed ASC NULLS LAST, start_lon ASC NULLS LAST, "
                "start_lat ASC NULLS LAST, end_lon ASC NULLS LAST, end_lat ASC NULLS LAST, link_id ASC NULLS LAST")


def day_filter(ts: str, as_of_local_date: str) -> str:
    """`ts` (naive UTC) falls on the given local date."""
    return f"CAST({local(ts)} AS DATE) = DATE '{as_of_local_date}'"


def occurred(message: str, ref_ts: str) -> str:
    """Local report time of an incident message relative to naive UTC instant `ref_ts`."""
    d = f"regexp_extract({message}, '\\((\\d{{1,2}}/\\d{{1,2}})\\)\\d{{1,2}}:\\d{{2}}', 1)"
    t = f"regexp_extract({message}, '(\\d{{1,2}}:\\d{{2}})', 1)"
    ref = local(ref_ts)

    def cand(shift: int) -> str:
        return (f"try_strptime(CAST(year({ref}) + ({shift}) AS VARCHAR) || '-' || split_part({d}, '/', 2) || '-' || "
                f"split_part({d}, '/', 1) || ' ' || {t}, '%Y-%m-%d %H:%M')")

    c = [cand(-1), cand(0), cand(1)]
    dist = [f"abs(epoch_us({x}) - epoch_us({ref}))" for x in c]
    return (f"(CASE WHEN {d} = '' OR {t} = '' THEN NULL ELSE "
            f"(SELECT t FROM (VALUES ({c[0]}, {dist[0]}), ({c[1]}, {dist[1]}), ({c[2]}, {dist[2]})) v(t, dd) "
            f"WHERE t IS NOT NULL ORDER BY dd, t LIMIT 1) END)")


def incident_body(message: str) -> str:
    return (f"trim(regexp_replace({message}, '\\(\\d{{1,2}}/\\d{{1,2}}\\)\\s*\\d{{1,2}}:\\d{{2}}\\s*', '', 'g'), ' ')")


INCIDENTS_CTE = f"""incidents AS (
  SELECT type, latitude, longitude, message, date_trunc('second', min(ts)) AS ingested_at
  FROM (SELECT *, {readable('logged_at')} AS ts FROM incident_log) WHERE ts IS NOT NULL
  GROUP BY ALL),
incidents_t AS (SELECT *, {occurred('message', 'ingested_at')} AS occurred_at FROM incidents)"""
