"""Series for charts of named stations, at every interval that a chart can zoom to."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators.columns import CALENDAR_UNITS, FIXED_SECONDS, sample_bucket
from aqlake.operators.joins import checked_broadcast
from aqlake.plans import loads

GASES = ("nox", "no2", "no")
ZOOM = ("hour", "day", "week", "month", "year")


def interval_code(words: str) -> str:
    """``15 minutes`` or ``month`` as the short form that :func:`sample_bucket` takes."""
    units = {word: code for code, word in CALENDAR_UNITS.items()}
    match = re.fullmatch(r"(?:([1-9]\d*) )?([a-z]+?)s?", words)
    if not match or match[2] not in units:
        raise ValueError(f"unknown interval {words!r}")
    return f"{match[1] or 1}{units[match[2]]}"


def chart_series(readings: DataFrame, stations: DataFrame, intervals: tuple[str, ...] = ZOOM, names: list[str] | None = None) -> DataFrame:
    """Mean NOx, NO2 and NO per station name, interval and bucket with readings.

    Readings are added up once, in buckets that all intervals are made of, and only these
    sums are counted again for each interval. ``names`` limits the series to some stations.
    """
    codes = {words: interval_code(words) for words in intervals}
    grain = math.gcd(*(int(code[:-1]) * FIXED_SECONDS.get(code[-1], 0) or 86400 for code in codes.values()))
    named = stations.select("site_id", "station_name")
    if names is not None:
        named = named.where(F.col("station_name").isin(names))
        readings = readings.join(checked_broadcast(named.select("site_id").distinct()), "site_id", "left_semi")
    seconds = F.unix_seconds("date_time")
    sums = readings.groupBy("site_id", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(grain))).alias("at")).agg(
        F.count("*").alias("readings"), *(F.sum(F.col(g).cast("double")).alias(f"sum_{g}") for g in GASES), *(F.count(g).alias(f"n_{g}") for g in GASES))
    buckets = F.inline(F.array(*(F.struct(F.lit(words).alias("interval"), sample_bucket("at", code).alias("bucket_start")) for words, code in codes.items())))
    return sums.join(checked_broadcast(named), "site_id").select("*", buckets).groupBy("station_name", "interval", "bucket_start").agg(
        F.sum("readings").alias("readings"), *(F.try_divide(F.sum(f"sum_{g}"), F.sum(f"n_{g}")).alias(f"avg_{g}") for g in GASES))


def station_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series of all stations from hours to years, from the stored tables."""
    stored = loads.stored_tables(spark, data_dir)
    return chart_series(stored["readings"], stored["stations"])


STATION_CHART_SERIES_SQL = """
SELECT station_name, i AS interval, CAST(date_trunc(i, date_time) AS TIMESTAMP) AS bucket_start, count(*) AS readings,
       avg(nox) AS avg_nox, avg(no2) AS avg_no2, avg("no") AS avg_no
FROM clean_readings r JOIN resolved_stations s ON r.site_id = s.site_id
CROSS JOIN (SELECT unnest(['hour', 'day', 'week', 'month', 'year']) AS i) t GROUP BY 1, 2, 3
"""
