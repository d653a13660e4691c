"""Order-dependent questions: reading-to-reading changes, running means,
reporting gaps, interpolated hourly series, exceedance episodes, running
8-hour ozone means and late arrivals in the export.

Reading-level sequences are split into (site, day) partitions so that a very
busy site does not land in a single task (see :mod:`aqlake.operators.sequences`).
Hour-level sequences hold at most one row per site and clock hour; their
length is bounded by the study period, so they use plain site windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqlake.functions.timefmt import hour_start, parse_instant
from aqlake.operators.cleaning import distinct_raw
from aqlake.operators.sequences import running_max_before, trailing_range_stats, with_previous
from aqlake.plans import inputs
from aqlake.plans.site_series import hourly_means
from aqlake.sources import tables

HOUR = 3600


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap in seconds since the site's previous reading and the change in NO2."""
    clean = inputs.clean_readings(spark, data_dir).select("reading_id", "site_id", "date_time", "no2")
    prev = with_previous(clean, ["site_id"], ["date_time", "reading_id"], ["no2"],
                         F.to_date("date_time"))
    return prev.select(
        "reading_id", "site_id", "date_time",
        F.col("prev_reading_id"),
        (F.unix_seconds("date_time") - F.unix_seconds("prev_date_time")).alias("gap_seconds"),
        (F.col("no2").cast("double") - F.col("prev_no2").cast("double")).alias("no2_change"),
    )


def rolling_24h_means(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """For each NO2 reading, count and mean of the site's NO2 values in (t - 24 h, t]."""
    clean = inputs.clean_readings(spark, data_dir).where(F.col("no2").isNotNull()) \
        .select("reading_id", "site_id", "date_time", "no2")
    stats = trailing_range_stats(clean, ["site_id"], "date_time", "no2", hours * HOUR)
    return stats.select("reading_id", "site_id", "date_time", "no2",
                        F.col("_n").alias("values_24h"), F.col("_mean").alias("no2_24h_mean"))


def _reported_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.kept_readings(spark, data_dir).select(
        "site_id", hour_start("date_time").alias("h")).distinct()


def gaps_between(hours: DataFrame, min_hours: int) -> DataFrame:
    """Gaps of at least ``min_hours`` between each site's reported hours (``site_id, h``)."""
    w = Window.partitionBy("site_id").orderBy("h")
    paired = hours.select("site_id", F.lag("h").over(w).alias("h1"), F.col("h").alias("h2"))
    missing = ((F.unix_seconds("h2") - F.unix_seconds("h1")) / HOUR - 1).cast("long")
    return paired.where(F.col("h1").isNotNull()).select(
        "site_id", (F.col("h1") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        F.col("h2").alias("gap_end"), missing.alias("missing_hours"),
    ).where(F.col("missing_hours") >= min_hours)


def reporting_gaps(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Stretches of at least ``min_hours`` clock hours in which a site sent nothing."""
    return gaps_between(_reported_hours(spark, data_dir), min_hours)


def _hourly_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_means(inputs.clean_readings(spark, data_dir), ("no2",)) \
        .where(F.col("mean_no2").isNotNull()).select("site_id", "hour_start", "mean_no2")


def gap_filled_hourly(spark: SparkSession, data_dir: str, max_fill: int = 6) -> DataFrame:
    """Hourly NO2 per site with gaps of 1 to ``max_fill`` hours linearly interpolated."""
    observed = _hourly_no2(spark, data_dir)
    w = Window.partitionBy("site_id").orderBy("hour_start")
    nxt = observed.select(
        "site_id", "hour_start", "mean_no2",
        F.lead("hour_start").over(w).alias("h2"), F.lead("mean_no2").over(w).alias("v2"))
    span = ((F.unix_seconds("h2") - F.unix_seconds("hour_start")) / HOUR).cast("long")
    gaps = nxt.where(F.col("h2").isNotNull() & (span >= 2) & (span <= max_fill + 1)).select(
        "site_id", "hour_start", "mean_no2", "v2", span.alias("span"),
        F.explode(F.sequence(F.lit(1), (span - 1).cast("int"))).alias("k"))
    filled = gaps.select(
        "site_id",
        F.timestamp_seconds(F.unix_seconds("hour_start") + F.col("k") * HOUR).alias("hour_start"),
        (F.col("mean_no2") + (F.col("v2") - F.col("mean_no2")) * F.col("k") / F.col("span")).alias("no2"),
        F.lit(True).alias("filled"))
    seen = observed.select("site_id", "hour_start", F.col("mean_no2").alias("no2"), F.lit(False).alias("filled"))
    return seen.unionByName(filled)


def exceedance_episodes(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Maximal runs of consecutive clock hours with hourly mean NO2 above ``threshold``.

    Runs are found as islands: consecutive hours share hour number minus row number.
    """
    above = _hourly_no2(spark, data_dir).where(F.col("mean_no2") > threshold)
    w = Window.partitionBy("site_id").orderBy("hour_start")
    island = (F.unix_seconds("hour_start") / HOUR).cast("long") - F.row_number().over(w)
    runs = above.select("site_id", "hour_start", "mean_no2", island.alias("island"))
    return runs.groupBy("site_id", "island").agg(
        F.min("hour_start").alias("start_hour"), F.max("hour_start").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"), F.max("mean_no2").alias("peak"),
    ).select("site_id", "start_hour", "end_hour", "hours", "peak")


def ozone_daily_max_8h(spark: SparkSession, data_dir: str, min_hours: int = 6) -> DataFrame:
    """Daily maximum of the running 8-hour mean ozone per site.

    The mean for hour h uses the hourly values present in h-7..h and needs at
    least ``min_hours`` of them; h itself may be missing, so hours up to
    8 - min_hours after a present hour are evaluated too.
    """
    hourly = hourly_means(inputs.clean_readings(spark, data_dir), ("o3",)) \
        .where(F.col("mean_o3").isNotNull()).select("site_id", "hour_start", "mean_o3")
    reach = 8 - min_hours
    candidates = hourly.select("site_id", F.explode(F.sequence(
        F.unix_seconds("hour_start"), F.unix_seconds("hour_start") + reach * HOUR,
        F.lit(HOUR).cast("long"))).alias("t")).distinct()
    values = hourly.select("site_id", F.unix_seconds("hour_start").alias("t"), "mean_o3")
    rows = candidates.join(values, ["site_id", "t"], "left")
    w = Window.partitionBy("site_id").orderBy("t").rangeBetween(-7 * HOUR, 0)
    running = rows.select("site_id", "t", F.count("mean_o3").over(w).alias("n"),
                          F.avg("mean_o3").over(w).alias("m8"))
    return running.where(F.col("n") >= min_hours).groupBy(
        "site_id", F.to_date(F.timestamp_seconds("t")).alias("day")).agg(F.max("m8").alias("max_8h_mean"))


def late_arrivals(spark: SparkSession, data_dir: str, tolerance_seconds: int = HOUR,
                  id_span: int = 1 << 20) -> DataFrame:
    """Raw rows whose time is more than ``tolerance_seconds`` behind the latest
    time already seen earlier in the export (export order = object_id2)."""
    raw = distinct_raw(tables.raw_readings(spark, data_dir).select("object_id2", "site_id", "date_time"))
    timed = raw.select("object_id2", "site_id", parse_instant("date_time").alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    seen = running_max_before(timed, "object_id2", "event_time", id_span)
    lateness = F.unix_seconds("max_before") - F.unix_seconds("event_time")
    return seen.where(lateness > tolerance_seconds).select(
        "object_id2", "site_id", "event_time", F.col("max_before").alias("max_seen"),
        lateness.alias("lateness_seconds"))


READING_DELTAS_SQL = """
SELECT reading_id, site_id, date_time,
       lag(reading_id) OVER w AS prev_reading_id,
       CAST(epoch(date_time) - epoch(lag(date_time) OVER w) AS BIGINT) AS gap_seconds,
       CAST(no2 AS DOUBLE) - CAST(lag(no2) OVER w AS DOUBLE) AS no2_change
FROM clean_readings
WINDOW w AS (PARTITION BY site_id ORDER BY date_time, reading_id)
"""

ROLLING_24H_MEANS_SQL = """
SELECT a.reading_id, a.site_id, a.date_time, a.no2, count(*) AS values_24h, avg(b.no2) AS no2_24h_mean
FROM clean_readings a JOIN clean_readings b
  ON a.site_id = b.site_id AND b.date_time > a.date_time - INTERVAL 24 HOUR AND b.date_time <= a.date_time
WHERE a.no2 IS NOT NULL AND b.no2 IS NOT NULL
GROUP BY a.reading_id, a.site_id, a.date_time, a.no2
"""

REPORTING_GAPS_SQL = """
WITH h AS (SELECT DISTINCT site_id, date_trunc('hour', date_time) AS h FROM clean_readings),
p AS (SELECT site_id, lag(h) OVER (PARTITION BY site_id ORDER BY h) AS h1, h AS h2 FROM h)
SELECT site_id, h1 + INTERVAL 1 HOUR AS gap_start, h2 AS gap_end,
       CAST((epoch(h2) - epoch(h1)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM p WHERE h1 IS NOT NULL AND (epoch(h2) - epoch(h1)) / 3600 - 1 >= 24
"""

GAP_FILLED_HOURLY_SQL = """
WITH o AS (
    SELECT site_id, date_trunc('hour', date_time) AS h, avg(no2) AS v
    FROM clean_readings GROUP BY 1, 2 HAVING avg(no2) IS NOT NULL),
n AS (
    SELECT site_id, h, v, lead(h) OVER (PARTITION BY site_id ORDER BY h) AS h2,
           lead(v) OVER (PARTITION BY site_id ORDER BY h) AS v2 FROM o),
g AS (
    SELECT site_id, h, v, v2, CAST((epoch(h2) - epoch(h)) / 3600 AS BIGINT) AS span FROM n
    WHERE h2 IS NOT NULL AND (epoch(h2) - epoch(h)) / 3600 BETWEEN 2 AND 7)
SELECT site_id, h AS hour_start, v AS no2, false AS filled FROM o
UNION ALL
SELECT site_id, h + k * INTERVAL 1 HOUR, v + (v2 - v) * k / span, true
FROM (SELECT *, unnest(range(1, span)) AS k FROM g) x
"""

EXCEEDANCE_EPISODES_SQL = """
WITH o AS (
    SELECT site_id, date_trunc('hour', date_time) AS h, avg(no2) AS v
    FROM clean_readings GROUP BY 1, 2 HAVING avg(no2) > 100),
i AS (SELECT site_id, h, v,
             CAST(epoch(h) / 3600 AS BIGINT) - row_number() OVER (PARTITION BY site_id ORDER BY h) AS isl
      FROM o)
SELECT site_id, min(h) AS start_hour, max(h) AS end_hour, count(*) AS hours, max(v) AS peak
FROM i GROUP BY site_id, isl
"""

OZONE_DAILY_MAX_8H_SQL = """
WITH o AS (
    SELECT site_id, date_trunc('hour', date_time) AS h, avg(o3) AS v
    FROM clean_readings GROUP BY 1, 2 HAVING avg(o3) IS NOT NULL),
c AS (SELECT DISTINCT site_id, h + k * INTERVAL 1 HOUR AS h
      FROM (SELECT site_id, h, unnest([0, 1, 2]) AS k FROM o) x),
m AS (
    SELECT c.site_id, c.h, count(o.v) AS n, avg(o.v) AS m8
    FROM c JOIN o ON o.site_id = c.site_id AND o.h BETWEEN c.h - INTERVAL 7 HOUR AND c.h
    GROUP BY 1, 2)
SELECT site_id, CAST(h AS DATE) AS day, max(m8) AS max_8h_mean FROM m WHERE n >= 6 GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
    SELECT DISTINCT object_id2, site_id,
           CAST(date_trunc('second', timezone('UTC', try_strptime(date_time,
                ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M:%S%z',
                 '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S.%f%z']))) AS TIMESTAMP) AS t
    FROM raw_readings),
s AS (SELECT object_id2, site_id, t,
             max(t) OVER (ORDER BY object_id2 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM r WHERE t IS NOT NULL)
SELECT object_id2, site_id, t AS event_time, m AS max_seen,
       CAST(epoch(m) - epoch(t) AS BIGINT) AS lateness_seconds
FROM s WHERE epoch(m) - epoch(t) > 3600
"""
