"""Area (constituency) views: boundaries, station placement, area means,
latest values per area, year-over-year change, the wide reading table and
monthly station rankings.

Readings meet the station dimension on site_id. Where the answer is an
aggregate per area, readings are first reduced to one row per site (or per
site and period), so the join carries one row per site; the wide table,
which keeps every reading, broadcasts the station dimension only after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqlake.operators.joins import checked_broadcast
from aqlake.plans import inputs
from aqlake.plans.site_series import data_completeness
from aqlake.schemas import MEASURES
from aqlake.session import job_folder
from aqlake.sources import files, tables


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed areas with the geometry of the boundary file named after them."""
    return inputs.areas(spark, data_dir)


def assign_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations in the area whose boundary strictly contains them."""
    return inputs.resolved_stations(spark, data_dir)


def _area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.constituency_list(spark, data_dir).select("constituency_id", "constituency_name")


def constituency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 and PM2.5 per area over readings of its resolved stations."""
    per_site = inputs.clean_readings(spark, data_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("no2").cast("double")).alias("s_no2"), F.count("no2").alias("n_no2"),
        F.sum(F.col("pm2_5").cast("double")).alias("s_pm2_5"), F.count("pm2_5").alias("n_pm2_5"))
    placed = inputs.resolved_stations(spark, data_dir).select("site_id", "constituency_id")
    joined = per_site.join(placed, "site_id").join(_area_names(spark, data_dir), "constituency_id")
    return joined.groupBy("constituency_id", "constituency_name").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("n").alias("readings"),
        F.try_divide(F.sum("s_no2"), F.sum("n_no2")).alias("mean_no2"),
        F.try_divide(F.sum("s_pm2_5"), F.sum("n_pm2_5")).alias("mean_pm2_5"))


def station_exposure_by_area(spark: SparkSession, data_dir: str, min_coverage: float = 0.75) -> DataFrame:
    """Area means with the reporting behind them; ``thin`` marks those with too little.

    Coverage is the share of clock hours with a reading, from each site's first to its
    last reporting month, silent months in between included.
    """
    month = F.make_date("year", "month", F.lit(1))
    per_site = data_completeness(spark, data_dir).groupBy("site_id").agg(
        F.sum("hours_reported").alias("reported"),
        (F.date_diff(F.add_months(F.max(month), 1), F.min(month)) * 24).cast("long").alias("expected"))
    placed = inputs.resolved_stations(spark, data_dir).select("site_id", "constituency_id")
    hours = per_site.join(placed, "site_id").groupBy("constituency_id").agg(
        F.sum("reported").alias("hours_reported"), F.sum("expected").alias("hours_expected"))
    coverage = F.col("hours_reported") / F.col("hours_expected")
    return constituency_means(spark, data_dir).join(hours, "constituency_id") \
        .withColumn("coverage", coverage).withColumn("thin", F.col("coverage") < min_coverage)


def constituency_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the resolved stations' latest NO2 values per area."""
    latest = inputs.kept_readings(spark, data_dir).groupBy("site_id").agg(
        F.max(F.struct("date_time", "reading_id", "no2")).alias("last"))
    placed = inputs.resolved_stations(spark, data_dir).select("site_id", "constituency_id")
    joined = latest.join(placed, "site_id").join(_area_names(spark, data_dir), "constituency_id")
    return joined.groupBy("constituency_id", "constituency_name").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count("last.no2").alias("stations_with_value"),
        F.avg("last.no2").alias("mean_latest_no2"))


def constituency_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean NO2 per area and its change from the previous calendar year."""
    per_site = inputs.clean_readings(spark, data_dir).where(F.col("no2").isNotNull()) \
        .groupBy("site_id", F.year("date_time").alias("year")).agg(
            F.sum(F.col("no2").cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
    placed = inputs.resolved_stations(spark, data_dir).select("site_id", "constituency_id")
    yearly = per_site.join(placed, "site_id").groupBy("constituency_id", "year").agg(
        (F.sum("s") / F.sum("n")).alias("mean_no2"))
    prev = yearly.select("constituency_id", (F.col("year") + 1).alias("year"),
                         F.col("mean_no2").alias("prev_mean_no2"))
    return yearly.join(prev, ["constituency_id", "year"], "left").select(
        "constituency_id", "year", "mean_no2", "prev_mean_no2",
        (F.col("mean_no2") - F.col("prev_mean_no2")).alias("change"))


WIDE_COLUMNS = ["reading_id", "date_time", "site_id", "station_name", "latitude", "longitude",
                "constituency_id", "constituency_name"] + MEASURES


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved stations with their area name: the attributes added to readings."""
    return inputs.resolved_stations(spark, data_dir).join(
        _area_names(spark, data_dir), "constituency_id")


def enrich_readings(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Readings inner-joined to the station dimension, in the wide column order."""
    return readings.join(checked_broadcast(dimension), "site_id").select(*WIDE_COLUMNS)


def wide_readings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Readings with station and area attributes, written as a Parquet folder
    (replacing earlier output) and read back."""
    out = output or job_folder(spark, data_dir, "wide_readings")
    wide = enrich_readings(inputs.clean_readings(spark, data_dir), station_dimension(spark, data_dir))
    files.parquet_sink(wide, out)
    return spark.read.parquet(out)


def monthly_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved stations ranked each month by mean NO2, worst first (1, 1, 3 on ties).

    Each month's window holds one row per station, so its size follows the
    number of stations, not of readings.
    """
    monthly = inputs.clean_readings(spark, data_dir).where(F.col("no2").isNotNull()) \
        .groupBy("site_id", F.year("date_time").alias("year"), F.month("date_time").alias("month")) \
        .agg(F.avg("no2").alias("mean_no2"))
    named = monthly.join(inputs.resolved_stations(spark, data_dir).select("site_id", "station_name"),
                         "site_id")
    w = Window.partitionBy("year", "month").orderBy(F.desc("mean_no2"))
    return named.select("year", "month", "site_id", "station_name", "mean_no2",
                        F.rank().over(w).alias("rank"))


def area_daily_exceedances(spark: SparkSession, data_dir: str, no2_limit: float = 200.0,
                           pm10_limit: float = 50.0) -> DataFrame:
    """Per area and UTC day: how many resolved stations reported, and how many
    exceeded the NO2 hourly limit (an hourly mean above ``no2_limit``) or the
    PM10 daily limit (a daily mean above ``pm10_limit``), for a daily map.

    Readings are reduced to hours, then to one row per site and day, before
    they meet the station dimension.
    """
    clean = inputs.clean_readings(spark, data_dir)
    hourly = clean.groupBy("site_id", F.date_trunc("hour", "date_time").alias("h")).agg(
        F.avg("no2").alias("no2"), F.sum(F.col("pm10").cast("double")).alias("s_pm10"),
        F.count("pm10").alias("n_pm10"))
    daily = hourly.groupBy("site_id", F.to_date("h").alias("day")).agg(
        F.max("no2").alias("max_hourly_no2"),
        F.try_divide(F.sum("s_pm10"), F.sum("n_pm10")).alias("pm10_mean"))
    flagged = daily.select(
        "site_id", "day",
        (F.coalesce(F.col("max_hourly_no2") > no2_limit, F.lit(False))
         | F.coalesce(F.col("pm10_mean") > pm10_limit, F.lit(False))).alias("exceeded"))
    placed = inputs.resolved_stations(spark, data_dir).select("site_id", "constituency_id")
    return flagged.join(placed, "site_id").groupBy("constituency_id", "day").agg(
        F.count(F.lit(1)).alias("stations_reporting"),
        F.count(F.when(F.col("exceeded"), 1)).alias("stations_exceeding"))


CONSTITUENCY_MEANS_SQL = """
SELECT s.constituency_id, c.constituency_name, count(DISTINCT r.site_id) AS stations, count(*) AS readings,
       avg(r.no2) AS mean_no2, avg(r.pm2_5) AS mean_pm2_5
FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
JOIN constituency_list c ON c.constituency_id = s.constituency_id
GROUP BY 1, 2
"""

STATION_EXPOSURE_BY_AREA_SQL = """
SELECT m.*, h.hours_reported, h.hours_expected, h.hours_reported / h.hours_expected AS coverage,
       h.hours_reported / h.hours_expected < 0.75 AS thin
FROM (SELECT s.constituency_id, c.constituency_name, count(DISTINCT r.site_id) AS stations, count(*) AS readings,
             avg(r.no2) AS mean_no2, avg(r.pm2_5) AS mean_pm2_5
      FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
      JOIN constituency_list c ON c.constituency_id = s.constituency_id GROUP BY 1, 2) m
JOIN (SELECT s.constituency_id, CAST(sum(n) AS BIGINT) AS hours_reported, CAST(sum(span) AS BIGINT) AS hours_expected
      FROM (SELECT site_id, count(DISTINCT date_trunc('hour', date_time)) AS n,
                   date_diff('hour', date_trunc('month', min(date_time)),
                             date_trunc('month', max(date_time)) + INTERVAL 1 MONTH) AS span
            FROM clean_readings GROUP BY 1) t JOIN resolved_stations s ON t.site_id = s.site_id GROUP BY 1) h
  ON h.constituency_id = m.constituency_id
"""

CONSTITUENCY_LATEST_SQL = """
WITH l AS (
    SELECT site_id, no2 FROM (
        SELECT site_id, no2, row_number() OVER (PARTITION BY site_id ORDER BY date_time DESC, reading_id DESC) AS rn
        FROM clean_readings) t WHERE rn = 1)
SELECT s.constituency_id, c.constituency_name, count(*) AS stations, count(l.no2) AS stations_with_value,
       avg(l.no2) AS mean_latest_no2
FROM l JOIN resolved_stations s ON l.site_id = s.site_id
JOIN constituency_list c ON c.constituency_id = s.constituency_id
GROUP BY 1, 2
"""

CONSTITUENCY_YEAR_OVER_YEAR_SQL = """
WITH y AS (
    SELECT s.constituency_id, CAST(year(r.date_time) AS INTEGER) AS year, avg(r.no2) AS mean_no2
    FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
    WHERE r.no2 IS NOT NULL GROUP BY 1, 2)
SELECT a.constituency_id, a.year, a.mean_no2, b.mean_no2 AS prev_mean_no2, a.mean_no2 - b.mean_no2 AS change
FROM y a LEFT JOIN y b ON a.constituency_id = b.constituency_id AND b.year = a.year - 1
"""

WIDE_READINGS_SQL = """
SELECT r.reading_id, r.date_time, r.site_id, s.station_name, s.latitude, s.longitude,
       s.constituency_id, c.constituency_name, r.nox, r.no2, r."no", r.pm10, r.o3, r.temperature,
       r.nvpm10, r.vpm10, r.nvpm2_5, r.pm2_5, r.vpm2_5, r.co, r.rh, r.pressure, r.so2
FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
JOIN constituency_list c ON c.constituency_id = s.constituency_id
"""

MONTHLY_STATION_RANKING_SQL = """
WITH m AS (
    SELECT r.site_id, s.station_name, CAST(year(r.date_time) AS INTEGER) AS year,
           CAST(month(r.date_time) AS INTEGER) AS month, avg(r.no2) AS mean_no2
    FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
    WHERE r.no2 IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT year, month, site_id, station_name, mean_no2,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY mean_no2 DESC) AS INTEGER) AS rank
FROM m
"""

ASSIGN_STATIONS_SQL = """
SELECT site_id, station_name, constituency_id, latitude, longitude FROM resolved_stations
"""

LOAD_BOUNDARIES_SQL = """
WITH f AS (
    SELECT replace(regexp_replace(file_name, '\\.geojson$', ''), '_', ' ') AS area_name,
           CAST(content AS JSON) AS j
    FROM boundary_files),
g AS (
    SELECT area_name,
           CASE j->>'type'
             WHEN 'Polygon' THEN [CAST(j->'coordinates' AS DOUBLE[][][])]
             WHEN 'MultiPolygon' THEN CAST(j->'coordinates' AS DOUBLE[][][][])
             WHEN 'Feature' THEN CASE j->'geometry'->>'type'
                 WHEN 'Polygon' THEN [CAST(j->'geometry'->'coordinates' AS DOUBLE[][][])]
                 ELSE CAST(j->'geometry'->'coordinates' AS DOUBLE[][][][]) END
             WHEN 'FeatureCollection' THEN flatten(list_transform(CAST(j->'features' AS JSON[]),
                 lambda x: CASE x->'geometry'->>'type'
                        WHEN 'Polygon' THEN [CAST(x->'geometry'->'coordinates' AS DOUBLE[][][])]
                        ELSE CAST(x->'geometry'->'coordinates' AS DOUBLE[][][][]) END))
           END AS geometry
    FROM f)
SELECT c.constituency_id, c.constituency_name, g.geometry
FROM constituency_list c JOIN g ON g.area_name = c.constituency_name
"""

AREA_DAILY_EXCEEDANCES_SQL = """
WITH hourly AS (
    SELECT site_id, date_trunc('hour', date_time) AS h, avg(no2) AS no2,
           sum(CAST(pm10 AS DOUBLE)) AS s_pm10, count(pm10) AS n_pm10
    FROM clean_readings GROUP BY 1, 2),
daily AS (
    SELECT site_id, CAST(h AS DATE) AS day, max(no2) AS mx, sum(s_pm10) / nullif(sum(n_pm10), 0) AS pm10
    FROM hourly GROUP BY 1, 2)
SELECT s.constituency_id, d.day, count(*) AS stations_reporting,
       count(*) FILTER (WHERE coalesce(d.mx > 200, false) OR coalesce(d.pm10 > 50, false)) AS stations_exceeding
FROM daily d JOIN resolved_stations s ON d.site_id = s.site_id
GROUP BY 1, 2
"""
