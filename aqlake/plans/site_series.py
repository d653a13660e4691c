"""Per-site summaries of the clean readings: hourly, daily, monthly, annual,
hour-of-day and fixed-width series, exceedance counts and coverage.

All are single grouped aggregates with fine-grained keys (site and a time
bucket), planned as a partial aggregate before the shuffle and a final one
after it. Counts and means need copies collapsed first; distinct counts do
not, and skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.functions.timefmt import bucket_start, hour_start, hours_in_month, iso_weekday
from aqlake.plans import inputs
from aqlake.schemas import MEASURES


def _avg(m: str, name: str | None = None) -> F.Column:
    return F.avg(m).alias(name or f"mean_{m}")


def hourly_means(readings: DataFrame, measures=("nox", "no2", "no", "pm10", "pm2_5")) -> DataFrame:
    """One row per site and UTC clock hour with readings: count and means."""
    return readings.groupBy("site_id", hour_start("date_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), *[_avg(m) for m in measures])


def hourly_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of NOx, NO2, NO, PM10 and PM2.5 per site."""
    return hourly_means(inputs.clean_readings(spark, data_dir))


def daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NO2 minimum, maximum, mean and count, and mean PM10, per site."""
    clean = inputs.clean_readings(spark, data_dir)
    return clean.groupBy("site_id", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("no2").alias("no2_count"),
        F.min("no2").cast("double").alias("no2_min"),
        F.max("no2").cast("double").alias("no2_max"),
        F.avg("no2").alias("no2_mean"),
        F.avg("pm10").alias("pm10_mean"),
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 and PM2.5 by UTC hour of day per site, over all years."""
    clean = inputs.clean_readings(spark, data_dir)
    return clean.groupBy("site_id", F.hour("date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), _avg("no2"), _avg("pm2_5"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 per site by ISO day of week (1 = Monday) and hour of day."""
    clean = inputs.clean_readings(spark, data_dir)
    return clean.groupBy("site_id", iso_weekday("date_time").alias("weekday"),
                         F.hour("date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), _avg("no2"))


def annual_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean NO2, PM10 and PM2.5 per site, with reading and NO2 counts."""
    clean = inputs.clean_readings(spark, data_dir)
    return clean.groupBy("site_id", F.year("date_time").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("no2").alias("no2_values"),
        _avg("no2"), _avg("pm10"), _avg("pm2_5"))


def monthly_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of all fifteen measures per site; empty months are absent."""
    clean = inputs.clean_readings(spark, data_dir)
    return clean.groupBy("site_id", F.year("date_time").alias("year"),
                         F.month("date_time").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), *[_avg(m) for m in MEASURES])


def no2_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median yearly change of NO2 per site, over all pairs of years of each calendar month.

    Comparing a month only with itself in other years leaves the seasons out. A site has
    one value per month, so the pairs are bounded by the years of the study period.
    """
    monthly = monthly_site_means(spark, data_dir).where(F.col("mean_no2").isNotNull())
    slopes = F.flatten(F.transform("points", lambda b: F.transform(
        F.filter("points", lambda a: a["year"] < b["year"]),
        lambda a: (b["mean_no2"] - a["mean_no2"]) / (b["year"] - a["year"]))))
    per_month = monthly.groupBy("site_id", "month").agg(F.collect_list(F.struct("year", "mean_no2")).alias("points")) \
        .select("site_id", F.size("points").alias("months"), slopes.alias("slopes"))
    per_site = per_month.groupBy("site_id").agg(
        F.sum("months").alias("months"), F.array_sort(F.flatten(F.collect_list("slopes"))).alias("slopes")) \
        .withColumn("pairs", F.size("slopes").cast("long")).where("pairs > 0")
    middle = (F.get("slopes", F.expr("int((pairs - 1) div 2)")) + F.get("slopes", F.expr("int(pairs div 2)"))) / 2
    return per_site.select("site_id", "months", "pairs", middle.alias("slope_per_year"))


def resample_site_means(spark: SparkSession, data_dir: str, width_seconds: int = 6 * 3600) -> DataFrame:
    """Fixed-width buckets per site, aligned to 1970-01-01 UTC; width is a parameter."""
    clean = inputs.clean_readings(spark, data_dir)
    return clean.groupBy("site_id", bucket_start("date_time", width_seconds).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("readings"), _avg("no2"), _avg("pm10"))


def sites_reporting_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: distinct reporting sites and readings.

    Grouping by (day, site) first keeps the distinct count an ordinary
    two-level aggregate.
    """
    clean = inputs.clean_readings(spark, data_dir)
    per_site = clean.groupBy(F.to_date("date_time").alias("day"), "site_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_site.groupBy("day").agg(F.count(F.lit(1)).alias("sites"), F.sum("n").alias("readings"))


STUDY_YEARS = list(range(2015, 2024))


def site_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean NO2 per site, one column per study year (y2015 to y2023)."""
    clean = inputs.clean_readings(spark, data_dir)
    pivot = clean.withColumn("year", F.year("date_time")).groupBy("site_id") \
        .pivot("year", STUDY_YEARS).agg(F.avg("no2"))
    return pivot.select("site_id", *[F.col(str(y)).alias(f"y{y}") for y in STUDY_YEARS])


def no2_hourly_exceedances(spark: SparkSession, data_dir: str, limit: float = 200.0) -> DataFrame:
    """Per site and year: hours with a mean NO2, and those strictly above ``limit``."""
    hourly = hourly_means(inputs.clean_readings(spark, data_dir), ("no2",)) \
        .where(F.col("mean_no2").isNotNull())
    return hourly.groupBy("site_id", F.year("hour_start").alias("year")).agg(
        F.count(F.lit(1)).alias("hours_measured"),
        F.count(F.when(F.col("mean_no2") > limit, 1)).alias("exceedance_hours"))


def pm10_daily_exceedances(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Per site and year: days with a mean PM10, and those strictly above ``limit``."""
    clean = inputs.clean_readings(spark, data_dir)
    daily = clean.groupBy("site_id", F.to_date("date_time").alias("day")).agg(
        F.avg("pm10").alias("mean_pm10")).where(F.col("mean_pm10").isNotNull())
    return daily.groupBy("site_id", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("days_measured"),
        F.count(F.when(F.col("mean_pm10") > limit, 1)).alias("exceedance_days"))


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the month's clock hours in which each site reported at least once.

    Copies cannot add hours, so this reads the kept rows without collapsing them.
    """
    kept = inputs.kept_readings(spark, data_dir)
    hours = kept.select("site_id", hour_start("date_time").alias("h")).distinct()
    per_month = hours.groupBy("site_id", F.year("h").alias("year"), F.month("h").alias("month")).agg(
        F.count(F.lit(1)).alias("hours_reported"))
    total = hours_in_month(F.col("year"), F.col("month"))
    return per_month.select(
        "site_id", "year", "month", total.alias("hours_in_month"), "hours_reported",
        (F.col("hours_reported") / total).alias("completeness"))


def approx_distinct_sites_per_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sites per month (HyperLogLog++; copies are harmless)."""
    kept = inputs.kept_readings(spark, data_dir)
    return kept.groupBy(F.year("date_time").alias("year"), F.month("date_time").alias("month")).agg(
        F.approx_count_distinct("site_id", rsd).alias("approx_sites"))


HOURLY_SITE_MEANS_SQL = """
SELECT site_id, date_trunc('hour', date_time) AS hour_start, count(*) AS readings,
       avg(nox) AS mean_nox, avg(no2) AS mean_no2, avg("no") AS mean_no, avg(pm10) AS mean_pm10,
       avg(pm2_5) AS mean_pm2_5
FROM clean_readings GROUP BY 1, 2
"""

DAILY_SITE_SUMMARY_SQL = """
SELECT site_id, CAST(date_time AS DATE) AS day, count(*) AS readings, count(no2) AS no2_count,
       CAST(min(no2) AS DOUBLE) AS no2_min, CAST(max(no2) AS DOUBLE) AS no2_max,
       avg(no2) AS no2_mean, avg(pm10) AS pm10_mean
FROM clean_readings GROUP BY 1, 2
"""

DIURNAL_PROFILE_SQL = """
SELECT site_id, CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS readings,
       avg(no2) AS mean_no2, avg(pm2_5) AS mean_pm2_5
FROM clean_readings GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE_SQL = """
SELECT site_id, CAST(isodow(date_time) AS INTEGER) AS weekday, CAST(hour(date_time) AS INTEGER) AS hour,
       count(*) AS readings, avg(no2) AS mean_no2
FROM clean_readings GROUP BY 1, 2, 3
"""

ANNUAL_SITE_MEANS_SQL = """
SELECT site_id, CAST(year(date_time) AS INTEGER) AS year, count(*) AS readings,
       count(no2) AS no2_values, avg(no2) AS mean_no2, avg(pm10) AS mean_pm10, avg(pm2_5) AS mean_pm2_5
FROM clean_readings GROUP BY 1, 2
"""

MONTHLY_SITE_MEANS_SQL = """
SELECT site_id, CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month,
       count(*) AS readings, avg(nox) AS mean_nox, avg(no2) AS mean_no2, avg("no") AS mean_no,
       avg(pm10) AS mean_pm10, avg(o3) AS mean_o3, avg(temperature) AS mean_temperature,
       avg(nvpm10) AS mean_nvpm10, avg(vpm10) AS mean_vpm10, avg(nvpm2_5) AS mean_nvpm2_5,
       avg(pm2_5) AS mean_pm2_5, avg(vpm2_5) AS mean_vpm2_5, avg(co) AS mean_co, avg(rh) AS mean_rh,
       avg(pressure) AS mean_pressure, avg(so2) AS mean_so2
FROM clean_readings GROUP BY 1, 2, 3
"""

NO2_TRENDS_SQL = """
WITH m AS (SELECT site_id, year(date_time) AS y, month(date_time) AS m, avg(no2) AS v
           FROM clean_readings WHERE no2 IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.site_id, (SELECT count(*) FROM m WHERE m.site_id = a.site_id) AS months, count(*) AS pairs,
       median((b.v - a.v) / (b.y - a.y)) AS slope_per_year
FROM m a JOIN m b ON a.site_id = b.site_id AND a.m = b.m AND a.y < b.y GROUP BY 1
"""

RESAMPLE_SITE_MEANS_SQL = """
SELECT site_id, to_timestamp(epoch(date_time) - (CAST(epoch(date_time) AS BIGINT) % 21600))::TIMESTAMP
         AS bucket_start,
       count(*) AS readings, avg(no2) AS mean_no2, avg(pm10) AS mean_pm10
FROM clean_readings GROUP BY 1, 2
"""

SITES_REPORTING_PER_DAY_SQL = """
SELECT CAST(date_time AS DATE) AS day, count(DISTINCT site_id) AS sites, count(*) AS readings
FROM clean_readings GROUP BY 1
"""

SITE_YEAR_PIVOT_SQL = """
SELECT site_id,
       avg(no2) FILTER (WHERE year(date_time) = 2015) AS y2015,
       avg(no2) FILTER (WHERE year(date_time) = 2016) AS y2016,
       avg(no2) FILTER (WHERE year(date_time) = 2017) AS y2017,
       avg(no2) FILTER (WHERE year(date_time) = 2018) AS y2018,
       avg(no2) FILTER (WHERE year(date_time) = 2019) AS y2019,
       avg(no2) FILTER (WHERE year(date_time) = 2020) AS y2020,
       avg(no2) FILTER (WHERE year(date_time) = 2021) AS y2021,
       avg(no2) FILTER (WHERE year(date_time) = 2022) AS y2022,
       avg(no2) FILTER (WHERE year(date_time) = 2023) AS y2023
FROM clean_readings GROUP BY 1
"""

NO2_HOURLY_EXCEEDANCES_SQL = """
WITH hourly AS (
    SELECT site_id, date_trunc('hour', date_time) AS h, avg(no2) AS m
    FROM clean_readings GROUP BY 1, 2)
SELECT site_id, CAST(year(h) AS INTEGER) AS year, count(*) AS hours_measured,
       count(*) FILTER (WHERE m > 200) AS exceedance_hours
FROM hourly WHERE m IS NOT NULL GROUP BY 1, 2
"""

PM10_DAILY_EXCEEDANCES_SQL = """
WITH daily AS (
    SELECT site_id, CAST(date_time AS DATE) AS d, avg(pm10) AS m
    FROM clean_readings GROUP BY 1, 2)
SELECT site_id, CAST(year(d) AS INTEGER) AS year, count(*) AS days_measured,
       count(*) FILTER (WHERE m > 50) AS exceedance_days
FROM daily WHERE m IS NOT NULL GROUP BY 1, 2
"""

DATA_COMPLETENESS_SQL = """
WITH m AS (
    SELECT site_id, CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month,
           count(DISTINCT date_trunc('hour', date_time)) AS hours_reported,
           CAST(24 * (last_day(min(date_time)) - CAST(date_trunc('month', min(date_time)) AS DATE) + 1)
                AS INTEGER) AS hours_in_month
    FROM clean_readings GROUP BY 1, 2, 3)
SELECT site_id, year, month, hours_in_month, hours_reported,
       hours_reported / hours_in_month AS completeness
FROM m
"""
