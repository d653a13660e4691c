"""Do the instruments measure right? Each station beside its neighbours, beside the
reference monitor, and beside its own past."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators.proximity import nearest_others
from aqlake.operators.sequences import with_previous
from aqlake.operators.spatial import station_points
from aqlake.plans import inputs
from aqlake.plans.site_series import monthly_site_means
from aqlake.sources import tables

SLOT = 60  # seconds; readings and reference readings meet in slots of this width


def neighbour_check(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each station's monthly NO2 against the median of its k nearest stations.

    Neighbours are chosen by place alone. Months in which none of them has a value give no row.
    """
    near = nearest_others(station_points(tables.station_list(spark, data_dir)), k)
    monthly = monthly_site_means(spark, data_dir).where(F.col("mean_no2").isNotNull()).select("site_id", "year", "month", "mean_no2")
    around = near.join(monthly.select(F.col("site_id").alias("other_id"), "year", "month", F.col("mean_no2").alias("other")), "other_id") \
        .groupBy("site_id", "year", "month").agg(F.count("*").alias("neighbours"), F.median("other").alias("neighbour_median"))
    return monthly.join(around, ["site_id", "year", "month"]).select(
        "site_id", "year", "month", "mean_no2", "neighbours", "neighbour_median", F.try_divide("mean_no2", "neighbour_median").alias("ratio"))


def nearest_in_time(readings: DataFrame, reference: DataFrame, max_gap: int) -> DataFrame:
    """Each reading with the reference reading nearest in time, if at most ``max_gap`` seconds away.

    Both have ``reading_id, site_id, date_time, no2``. Of two equally near the earlier counts,
    and of several at one instant the one with the greatest id. Every reference instant is
    nearest to one span of time, and a reading looks for its span: that is a plain join,
    which Spark can split however many readings come from one site or hour.
    """
    instants = reference.groupBy(F.unix_seconds("date_time").alias("at")).agg(F.max(F.struct("reading_id", "no2")).alias("r")) \
        .select(F.lit(0).alias("series"), "at", "r.reading_id", "r.no2")
    linked = with_previous(instants, ["series"], ["at"], ["reading_id", "no2"], F.expr("at div 86400"))
    middle = F.expr("(at + prev_at) div 2")

    def span(low, high, prefix=""):
        return F.struct(low.alias("low"), high.alias("high"), *(F.col(prefix + c).alias(c) for c in ("at", "reading_id", "no2")))

    before = span(F.greatest(F.col("at") - max_gap, middle + 1), F.col("at"))
    after_previous = span(F.col("prev_at") + 1, F.least(middle, F.col("prev_at") + max_gap), "prev_")
    last = instants.groupBy("series").agg(F.max_by(F.struct("at", "reading_id", "no2"), "at").alias("r")).select("r.*")
    spans = linked.select(F.inline(F.array(before, after_previous))).unionByName(
        last.select(F.inline(F.array(span(F.col("at") + 1, F.col("at") + max_gap)))))
    spans = spans.where("low <= high").select(
        F.explode(F.sequence(F.expr(f"low div {SLOT}"), F.expr(f"high div {SLOT}"))).alias("slot"), "low", "high",
        F.col("at").alias("reference_at"), F.col("reading_id").alias("reference_id"), F.col("no2").alias("reference_no2"))
    asked = readings.withColumn("at", F.unix_seconds("date_time")).withColumn("slot", F.expr(f"at div {SLOT}"))
    return asked.join(spans, "slot").where(F.col("at").between(F.col("low"), F.col("high"))).select(
        "reading_id", "site_id", "date_time", "no2", "reference_id", (F.col("reference_at") - F.col("at")).alias("gap_seconds"), "reference_no2")


def reference_monitor_pairs(spark: SparkSession, data_dir: str, reference: int = 203, max_gap: int = 3600) -> DataFrame:
    """NO2 readings of all other sites beside the reference site's reading nearest in time."""
    readings = inputs.clean_readings(spark, data_dir).where(F.col("no2").isNotNull()).select("reading_id", "site_id", "date_time", "no2")
    return nearest_in_time(readings.where(F.col("site_id") != reference), readings.where(F.col("site_id") == reference), max_gap)


def best_periods(values: np.ndarray, penalty: float) -> list[int]:
    """Where the periods begin that leave the least squared deviation, each cut costing ``penalty``.

    Solved from the end: the best way to cut what follows a place doesn't depend on what is
    before it. Costs within 1e-9 are equal; fewer cuts win then, and then the earlier cut.
    """
    n = len(values)
    sums, squares = np.concatenate(([0.0], np.cumsum(values))), np.concatenate(([0.0], np.cumsum(values**2)))
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        total = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + cost[ends] + penalty * (ends < n)
        count = cuts[ends] + (ends < n)
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[np.argmin(count[equal])]
        cost[i], cuts[i], following[i] = total[best], count[best], ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods between lasting jumps of a site's weekly NO2 against the median of all sites.

    Ranks take the place of the values, so that a few spikes don't make a shift. A site has
    one value for each week of the study period at most, so its series fits one task.
    """
    weekly = inputs.clean_readings(spark, data_dir).where(F.col("no2").isNotNull()) \
        .groupBy("site_id", F.date_trunc("week", "date_time").cast("date").alias("week")).agg(F.median("no2").alias("own"))
    network = weekly.groupBy("week").agg(F.median("own").alias("usual")).where("usual > 0")
    relative = weekly.join(network, "week").select("site_id", "week", (F.col("own") / F.col("usual")).alias("value"))

    def periods(site: pd.DataFrame) -> pd.DataFrame:
        site = site.sort_values("week", ignore_index=True)
        n = len(site)
        starts = best_periods(((site["value"].rank() - 0.5) / n).to_numpy(), math.log(n) / 4)
        parts = [site.iloc[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return pd.DataFrame([(p["site_id"].iloc[0], p["week"].iloc[0], p["week"].iloc[-1], len(p), p["value"].median()) for p in parts],
                            columns=["site_id", "start_week", "end_week", "weeks", "level"])

    return relative.groupBy("site_id").applyInPandas(periods, "site_id long, start_week date, end_week date, weeks long, level double")


NEIGHBOUR_CHECK_SQL = """
WITH p AS (SELECT DISTINCT site_id, radians(latitude) AS lat, radians(longitude) AS lon FROM station_list
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
    SELECT site_id, other_id FROM (
        SELECT a.site_id, b.site_id AS other_id, row_number() OVER (PARTITION BY a.site_id ORDER BY
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2), b.site_id) AS place
        FROM p a JOIN p b ON a.site_id <> b.site_id) t WHERE place <= 5),
m AS (SELECT site_id, CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month, avg(no2) AS v
      FROM clean_readings WHERE no2 IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT near.site_id, year, month, count(*) AS neighbours, median(v) AS mid FROM near JOIN m ON m.site_id = other_id GROUP BY 1, 2, 3)
SELECT m.site_id, m.year, m.month, m.v AS mean_no2, neighbours, mid AS neighbour_median, m.v / nullif(mid, 0) AS ratio
FROM m JOIN g ON m.site_id = g.site_id AND m.year = g.year AND m.month = g.month
"""

REFERENCE_MONITOR_PAIRS_SQL = """
WITH r AS (SELECT reading_id, site_id, date_time, no2 FROM clean_readings WHERE no2 IS NOT NULL)
SELECT reading_id, site_id, date_time, no2, reference_id, gap_seconds, reference_no2 FROM (
    SELECT a.*, b.reading_id AS reference_id, date_diff('second', a.date_time, b.date_time) AS gap_seconds, b.no2 AS reference_no2,
           row_number() OVER (PARTITION BY a.reading_id ORDER BY abs(date_diff('second', a.date_time, b.date_time)), b.date_time, b.reading_id DESC) AS place
    FROM r a JOIN r b ON b.site_id = 203 AND b.date_time BETWEEN a.date_time - INTERVAL 1 HOUR AND a.date_time + INTERVAL 1 HOUR
    WHERE a.site_id <> 203) t
WHERE place = 1
"""
