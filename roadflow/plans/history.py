"""Yearly statistics queries and the annual history load over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators import history as ops
from roadflow.schemas import ROAD_YEARLY, SIGNAL_COUNTS, VEHICLE_ENGINES, VEHICLE_MAKES
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.feeds import read_annual_csv
from roadflow.sources.sinks import overwrite_table, scan_table as preview
from roadflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def clean_population(spark: SparkSession, data_dir: str, keep_fuel: bool = False) -> DataFrame:
    """Vehicle-by-make statistics with blank fuel types cleaned (fuel dropped unless kept)."""
    return ops.clean_population(_t(spark, data_dir, "vehicle_makes"), keep_fuel)


CLEAN_POPULATION_SQL = "SELECT vehicle_class, year, make, number FROM vehicle_makes"


def clean_road_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and the two average road speeds."""
    return ops.clean_road_conditions(_t(spark, data_dir, "road_yearly"))


CLEAN_ROAD_CONDITIONS_SQL = """
SELECT year, CAST(ave_speed_expressway AS DOUBLE) AS ave_speed_expressway,
       CAST(ave_speed_arterial_roads AS DOUBLE) AS ave_speed_arterial_roads FROM road_yearly
"""


def annual_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly average speed per road type as a long series."""
    return ops.annual_speeds(ops.clean_road_conditions(_t(spark, data_dir, "road_yearly")))


ANNUAL_SPEEDS_SQL = """
SELECT year, 'Expressway' AS road_type, CAST(ave_speed_expressway AS DOUBLE) AS avg_speed FROM road_yearly
UNION ALL
SELECT year, 'Arterial Roads', CAST(ave_speed_arterial_roads AS DOUBLE) FROM road_yearly
ORDER BY year, road_type
"""


def annual_traffic_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic lights per year, as stored."""
    return ops.annual_traffic_lights(_t(spark, data_dir, "signal_counts"))


ANNUAL_TRAFFIC_LIGHTS_SQL = "SELECT year, traffic_lights FROM signal_counts ORDER BY year"


def _source(spark, data_dir, source: str) -> tuple[DataFrame, str]:
    if source == "make":
        return _t(spark, data_dir, "vehicle_makes"), "make"
    if source == "cc":
        return _t(spark, data_dir, "vehicle_engines"), "cc_rating"
    raise ValueError("source must be 'make' or 'cc'")


def population_by_year(spark: SparkSession, data_dir: str, vehicle_class: str = "cars",
                       source: str = "make") -> DataFrame:
    """Total registered vehicles of a class per year."""
    df, _ = _source(spark, data_dir, source)
    return ops.population_by_year(df, vehicle_class)


POPULATION_BY_YEAR_SQL = """
SELECT year, CAST(sum(number) AS BIGINT) AS total_number FROM vehicle_makes WHERE vehicle_class = 'cars'
GROUP BY year ORDER BY year
"""


def population_for_make(spark: SparkSession, data_dir: str, vehicle_class: str = "cars",
                        make: str | None = None) -> DataFrame:
    """Registered vehicles of one exact make per year (default: the class's largest make)."""
    return ops.population_for_make(_t(spark, data_dir, "vehicle_makes"), vehicle_class, make)


POPULATION_FOR_MAKE_SQL = """
WITH pick AS (SELECT make FROM vehicle_makes WHERE vehicle_class = 'cars' GROUP BY make
              ORDER BY sum(number) DESC NULLS LAST, make LIMIT 1)
SELECT year, CAST(sum(number) AS BIGINT) AS total_number FROM vehicle_makes
WHERE vehicle_class = 'cars' AND make = (SELECT make FROM pick) GROUP BY year ORDER BY year
"""


def population_for_cc(spark: SparkSession, data_dir: str, vehicle_class: str = "cars",
                      cc_rating: str | None = None) -> DataFrame:
    """Registered vehicles of one engine-size class per year (default: the class's largest)."""
    return ops.population_for_cc(_t(spark, data_dir, "vehicle_engines"), vehicle_class, cc_rating)


POPULATION_FOR_CC_SQL = """
WITH pick AS (SELECT cc_rating FROM vehicle_engines WHERE vehicle_class = 'cars' GROUP BY cc_rating
              ORDER BY sum(number) DESC NULLS LAST, cc_rating LIMIT 1)
SELECT year, CAST(sum(number) AS BIGINT) AS total_number FROM vehicle_engines
WHERE vehicle_class = 'cars' AND cc_rating = (SELECT cc_rating FROM pick) GROUP BY year ORDER BY year
"""


def population_categories(spark: SparkSession, data_dir: str, vehicle_class: str = "cars",
                          dimension: str = "make") -> DataFrame:
    """Sorted distinct makes or engine-size ratings of a class."""
    df, col = _source(spark, data_dir, "make" if dimension == "make" else "cc")
    return ops.population_categories(df, vehicle_class, col)


POPULATION_CATEGORIES_SQL = """
SELECT DISTINCT make AS category FROM vehicle_makes WHERE vehicle_class = 'cars' ORDER BY category NULLS LAST
"""


def population_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in registered vehicles per class and make from one year to the next."""
    return ops.population_year_over_year(_t(spark, data_dir, "vehicle_makes"))


POPULATION_YEAR_OVER_YEAR_SQL = """
WITH t AS (SELECT vehicle_class, make, year, CAST(sum(number) AS BIGINT) AS total_number FROM vehicle_makes
           GROUP BY ALL)
SELECT t.vehicle_class, t.make, t.year, t.total_number, p.total_number AS previous_total,
  CASE WHEN t.total_number IS NOT NULL AND p.total_number IS NOT NULL AND p.total_number <> 0
       THEN t.total_number - p.total_number END AS change,
  CASE WHEN t.total_number IS NOT NULL AND p.total_number IS NOT NULL AND p.total_number <> 0
       THEN 100.0 * (t.total_number - p.total_number) / p.total_number END AS change_pct
FROM t LEFT JOIN t p ON p.vehicle_class = t.vehicle_class AND p.make = t.make AND p.year = t.year - 1
"""


def top_makes_by_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest makes of each class and year with their share."""
    return ops.top_makes_by_year(_t(spark, data_dir, "vehicle_makes"), k)


TOP_MAKES_BY_YEAR_SQL = """
WITH t AS (SELECT vehicle_class, make, year, CAST(sum(number) AS BIGINT) AS total_number FROM vehicle_makes
           GROUP BY ALL HAVING sum(number) IS NOT NULL),
r AS (SELECT *, total_number / sum(total_number) OVER (PARTITION BY vehicle_class, year) AS share,
             CAST(row_number() OVER (PARTITION BY vehicle_class, year ORDER BY total_number DESC, make) AS INTEGER)
               AS rank FROM t)
SELECT vehicle_class, year, rank, make, total_number, share FROM r WHERE rank <= 5
"""


def scan_table(spark: SparkSession, data_dir: str, table: str = "vehicle_makes", limit: int = 500) -> DataFrame:
    """Unordered capped preview of a table with lower-cased column names."""
    return preview(_t(spark, data_dir, table), limit)


# Target datasets of the annual history load and how each is made from the stored statistics.
HISTORY_DATASETS = [
    ("cars_make", "vehicle_makes", "cars"),
    ("mc_make", "vehicle_makes", "motorcycles"),
    ("cars_cc", "vehicle_engines", "cars"),
    ("mc_cc", "vehicle_engines", "motorcycles"),
    ("road_traffic_condition", "road_yearly", None),
    ("annual_traffic_lights", "signal_counts", None),
]


def load_history(spark: SparkSession, sources: dict[str, DataFrame | None], target_dir: str) -> DataFrame:
    """Load each yearly dataset independently into its own table under `target_dir`.

    `sources` maps a stored statistics table name to its DataFrame (or None
    when absent).  A missing source is reported as 'missing' with 0 rows and
    does not stop the others.  Returns (dataset, rows_loaded, status).
    """
    report = []
    for dataset, source, vclass in HISTORY_DATASETS:
        df = sources.get(source)
        if df is None:
            report.append((dataset, 0, "missing"))
            continue
        if source == "vehicle_makes":
            out = ops.clean_population(df.where(F.col("vehicle_class") == vclass)).drop("vehicle_class")
        elif source == "vehicle_engines":
            out = df.where(F.col("vehicle_class") == vclass).select("year", "cc_rating", "number")
        elif source == "road_yearly":
            out = ops.clean_road_conditions(df)
        else:
            out = ops.annual_traffic_lights(df)
        path = f"{target_dir}/{dataset}"
        overwrite_table(out, path)
        report.append((dataset, spark.read.parquet(path).count(), "loaded"))
    return spark.createDataFrame(report, "dataset string, rows_loaded bigint, status string")


def load_annual_history(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the six yearly tables from `data_dir` and report what was loaded."""
    ensure_utc(spark)
    sources: dict[str, DataFrame | None] = {}
    for name in ("vehicle_makes", "vehicle_engines", "road_yearly", "signal_counts"):
        try:
            sources[name] = read_table(spark, data_dir, name)
        except AnalysisException:
            sources[name] = None
    return load_history(spark, sources, target_dir or fresh_work_dir(spark, "annual_history"))


LOAD_ANNUAL_HISTORY_SQL = """
SELECT 'cars_make' AS dataset, count(*) FILTER (WHERE vehicle_class = 'cars') AS rows_loaded, 'loaded' AS status
FROM vehicle_makes
UNION ALL SELECT 'mc_make', count(*) FILTER (WHERE vehicle_class = 'motorcycles'), 'loaded' FROM vehicle_makes
UNION ALL SELECT 'cars_cc', count(*) FILTER (WHERE vehicle_class = 'cars'), 'loaded' FROM vehicle_engines
UNION ALL SELECT 'mc_cc', count(*) FILTER (WHERE vehicle_class = 'motorcycles'), 'loaded' FROM vehicle_engines
UNION ALL SELECT 'road_traffic_condition', count(*), 'loaded' FROM road_yearly
UNION ALL SELECT 'annual_traffic_lights', count(*), 'loaded' FROM signal_counts
"""


_MAKES = T.StructType([f for f in VEHICLE_MAKES.fields if f.name != "vehicle_class"])
_ENGINES = T.StructType([f for f in VEHICLE_ENGINES.fields if f.name != "vehicle_class"])
# Files of the yearly statistics with their columns in order.
ANNUAL_FILES = {"cars_make": _MAKES, "mc_make": _MAKES, "cars_cc": _ENGINES, "mc_cc": _ENGINES,
                "road_traffic_condition": ROAD_YEARLY, "annual_traffic_lights": SIGNAL_COUNTS}


def load_annual_files(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load each yearly CSV file of `source_dir` into its own clean table below `target_dir`, replacing it.

    A missing file is reported as 'missing' with 0 rows; its table is left as it is and the others still load.
    Returns (dataset, rows_loaded, status).
    """
    report = []
    for dataset, schema in ANNUAL_FILES.items():
        try:
            rows = read_annual_csv(spark, f"{source_dir}/{dataset}.csv", schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            report.append((dataset, 0, "missing"))
            continue
        if schema is _MAKES:
            rows = ops.clean_population(rows)
        elif schema is ROAD_YEARLY:
            rows = ops.clean_road_conditions(rows)
        overwrite_table(rows, f"{target_dir}/{dataset}")
        report.append((dataset, spark.read.parquet(f"{target_dir}/{dataset}").count(), "loaded"))
    return spark.createDataFrame(report, "dataset string, rows_loaded bigint, status string")


def annual_figures(spark: SparkSession, tables_dir: str, datasets: list[str] | None = None) -> DataFrame:
    """All yearly figures of the clean tables as one long table: dataset, year, category, value."""
    parts = []
    for dataset in datasets or list(ANNUAL_FILES):
        table = spark.read.parquet(f"{tables_dir}/{dataset}")
        named = [c for c in ("make", "cc_rating") if c in table.columns]
        figures = [c for c in table.columns if c not in ("year", *named)]
        entries = [F.struct((F.col(named[0]) if named else F.lit(c)).alias("category"), F.col(c).cast("double").alias("value"))
                   for c in figures]
        parts.append(table.select(F.lit(dataset).alias("dataset"), "year", F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, parts)
