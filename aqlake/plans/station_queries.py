"""The five station questions: peak, rush-hour means, overall means, monthly
means at one station, and the latest value per station.

Readings are joined to resolved stations (those placed in an area) on site_id.
Aggregating questions first reduce readings to one row per site (sums and
counts), so the join to the station dimension carries one row per site instead
of one per reading, whichever join Spark picks for it. Questions that copies
of a reading cannot change (maximum, latest) skip the de-duplicating shuffle
altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.functions.timefmt import hour_of, in_year
from aqlake.operators.cleaning import collapse_copies, kept_readings, measure_value
from aqlake.operators.columns import latest_on
from aqlake.operators.joins import checked_broadcast
from aqlake.plans import inputs
from aqlake.sources import tables


def _mean(sum_col: str, count_col: str) -> F.Column:
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def _site_sums(readings: DataFrame, measures: list[str]) -> DataFrame:
    """Per site: sum and count of each measure's non-null values."""
    aggs = []
    for m in measures:
        aggs += [F.sum(F.col(m).cast("double")).alias(f"s_{m}"), F.count(m).alias(f"n_{m}")]
    return readings.groupBy("site_id").agg(*aggs)


def peak_reading(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """When and where the year's highest NOx was recorded, keeping all ties.

    M is the maximum nox of the clean readings of ``year``; every clean reading
    of any year equal to M is reported with its resolved station's name.
    """
    kept = inputs.kept_readings(spark, data_dir, year)
    peak = kept.where(in_year("date_time", year)).agg(F.max("nox"))
    # The equality runs on the raw rows first, so times are parsed only for
    # the few rows that carry the peak value.
    raw = tables.raw_readings(spark, data_dir)
    candidates = raw.where(measure_value("nox") == peak.scalar())
    hits = collapse_copies(kept_readings(candidates))
    stations = inputs.resolved_stations(spark, data_dir).select("site_id", "station_name")
    return hits.join(stations, "site_id").select("date_time", "station_name", "nox")


def name_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean PM2.5 and volatile PM2.5 per station name."""
    sums = _site_sums(readings, ["pm2_5", "vpm2_5"])
    return sums.join(stations.select("site_id", "station_name"), "site_id").groupBy("station_name").agg(
        _mean("s_pm2_5", "n_pm2_5").alias("mean_pm2_5"),
        _mean("s_vpm2_5", "n_vpm2_5").alias("mean_vpm2_5"),
    )


def rush_hour_means(spark: SparkSession, data_dir: str, year: int = 2022, hour: int = 8) -> DataFrame:
    """Mean PM2.5 and volatile PM2.5 per station name in one hour of day of one year."""
    kept = inputs.kept_readings(spark, data_dir, year)
    picked = collapse_copies(kept.where(in_year("date_time", year) & (hour_of("date_time") == hour)))
    return name_means(picked, inputs.resolved_stations(spark, data_dir))


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and volatile PM2.5 per station name over all clean readings."""
    return name_means(inputs.clean_readings(spark, data_dir), inputs.resolved_stations(spark, data_dir))


def monthly_means(spark: SparkSession, data_dir: str, name: str = "Cinder Parade") -> DataFrame:
    """Monthly mean NOx, NO2 and NO over every site named ``name``.

    Ordered by month number descending, then year descending.
    """
    sites = inputs.resolved_stations(spark, data_dir).where(F.col("station_name") == name) \
        .select("site_id").distinct()
    kept = inputs.kept_readings(spark, data_dir).join(checked_broadcast(sites), "site_id", "left_semi")
    return month_means(collapse_copies(kept)).orderBy(F.desc("month"), F.desc("year"))


def month_means(readings: DataFrame) -> DataFrame:
    """Mean NOx, NO2 and NO per calendar month."""
    return readings.groupBy(F.month("date_time").alias("month"), F.year("date_time").alias("year")).agg(
        F.avg("nox").alias("avg_nox"), F.avg("no2").alias("avg_no2"), F.avg("no").alias("avg_no"))


def latest_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved station's most recent NO2 value (null when that reading has none).

    Latest is the greatest date_time, ties to the greatest reading_id. A max
    over a struct is an ordinary partial aggregate, so a very busy site is
    reduced on the map side instead of being sorted in one task.
    """
    return latest_values(inputs.kept_readings(spark, data_dir), inputs.resolved_stations(spark, data_dir))


def latest_values(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """NO2 of each station's last reading; copies of a reading do no harm."""
    latest = readings.groupBy("site_id").agg(F.max(F.struct("date_time", "reading_id", "no2")).alias("last"))
    return latest.join(stations.select("site_id", "station_name"), "site_id").select("site_id", "station_name", F.col("last.no2").alias("no2"))


def latest_reading_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole latest clean reading of every reporting site, placed in an area or not
    (greatest date_time, ties to the greatest reading_id; null measures kept)."""
    return latest_on(inputs.kept_readings(spark, data_dir), "date_time", ["site_id"], "reading_id")


# DuckDB statements of the same results, used by the tests; prefixed with the derived
# inputs of aqlake.plans.inputs.
PEAK_READING_SQL = """
SELECT r.date_time, s.station_name, r.nox
FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
WHERE r.nox = (SELECT max(nox) FROM clean_readings
               WHERE date_time >= TIMESTAMP '2022-01-01' AND date_time < TIMESTAMP '2023-01-01')
"""

RUSH_HOUR_MEANS_SQL = """
SELECT s.station_name, avg(r.pm2_5) AS mean_pm2_5, avg(r.vpm2_5) AS mean_vpm2_5
FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
WHERE year(r.date_time) = 2022 AND hour(r.date_time) = 8
GROUP BY s.station_name
"""

STATION_MEANS_SQL = """
SELECT s.station_name, avg(r.pm2_5) AS mean_pm2_5, avg(r.vpm2_5) AS mean_vpm2_5
FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
GROUP BY s.station_name
"""

MONTHLY_MEANS_SQL = """
SELECT CAST(month(r.date_time) AS INTEGER) AS month, CAST(year(r.date_time) AS INTEGER) AS year,
       avg(r.nox) AS avg_nox, avg(r.no2) AS avg_no2, avg(r."no") AS avg_no
FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
WHERE s.station_name = 'Cinder Parade'
GROUP BY 1, 2
ORDER BY 1 DESC, 2 DESC
"""

LATEST_PER_STATION_SQL = """
SELECT site_id, station_name, no2 FROM (
    SELECT r.site_id, s.station_name, r.no2,
           row_number() OVER (PARTITION BY r.site_id ORDER BY r.date_time DESC, r.reading_id DESC) AS rn
    FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id) t
WHERE rn = 1
"""

LATEST_READING_PER_SITE_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date_time DESC, reading_id DESC) AS rn
    FROM clean_readings) t
WHERE rn = 1
"""
