"""Station change log: validity intervals, the as-of join of readings to the
version valid at their time, merging current versions into the station
table, and area changes caused by station moves.

A site's versions are few, so per-site windows over the log are small. The
as-of join is an equi-join on site_id with the interval as a join filter;
the version table is broadcast after a size check, otherwise adaptive
execution splits a busy site's partition and replicates its few versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqlake.operators import spatial
from aqlake.operators.joins import checked_broadcast
from aqlake.plans import inputs
from aqlake.session import ensure_utc, job_folder
from aqlake.sources import tables
from aqlake.sources.storage import next_version_path


def history(versions: DataFrame) -> DataFrame:
    """Validity intervals from a change log (exact repeats once; the greatest
    change_id wins among versions sharing site_id and valid_from)."""
    kept = versions.dropDuplicates().groupBy("site_id", "valid_from").agg(
        F.max(F.struct("change_id", "station_name", "latitude", "longitude")).alias("v"))
    w = Window.partitionBy("site_id").orderBy("valid_from")
    return kept.select(
        "site_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
        "v.change_id", "v.station_name", "v.latitude", "v.longitude",
    ).withColumn("is_current", F.col("valid_to").isNull())


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of the station change log."""
    ensure_utc(spark)
    return history(tables.station_versions(spark, data_dir))


def asof_join(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each reading with the version valid at its time (valid_from <= t < valid_to)."""
    v = intervals.select("site_id", "valid_from", "valid_to", "change_id", "station_name",
                         "latitude", "longitude")
    cond = (
        (readings["site_id"] == v["site_id"])
        & (readings["date_time"] >= v["valid_from"])
        & (v["valid_to"].isNull() | (readings["date_time"] < v["valid_to"]))
    )
    joined = readings.join(checked_broadcast(v), cond, "inner")
    return joined.select(readings["reading_id"], readings["site_id"], readings["date_time"],
                         readings["no2"], v["change_id"], v["station_name"], v["latitude"],
                         v["longitude"])


def asof_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings joined to the station version valid when each was taken."""
    readings = inputs.clean_readings(spark, data_dir).select("reading_id", "site_id", "date_time", "no2")
    return asof_join(readings, station_history(spark, data_dir))


def merge_current_versions(stations: DataFrame, intervals: DataFrame) -> DataFrame:
    """Stations with each site's current version merged in (new sites inserted).

    A site with a current version takes its name and position (nulls
    included) and source 'version'; other sites keep theirs with source 'list'.
    """
    target = stations.dropDuplicates(["site_id"]).select(
        "site_id", F.col("station_name").alias("t_name"), F.col("latitude").alias("t_lat"),
        F.col("longitude").alias("t_lon"))
    current = intervals.where("is_current").select(
        "site_id", F.col("station_name").alias("s_name"), F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lon"), F.lit(True).alias("has_version"))
    merged = target.join(current, "site_id", "full_outer")
    hv = F.col("has_version").isNotNull()
    return merged.select(
        "site_id",
        F.when(hv, F.col("s_name")).otherwise(F.col("t_name")).alias("station_name"),
        F.when(hv, F.col("s_lat")).otherwise(F.col("t_lat")).alias("latitude"),
        F.when(hv, F.col("s_lon")).otherwise(F.col("t_lon")).alias("longitude"),
        F.when(hv, F.lit("version")).otherwise(F.lit("list")).alias("source"),
    )


def upsert_stations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge current versions into the stations table and return the new table.

    The table is a folder of committed versions: each merge starts from the station
    list as it is now, writes the next version, and readers only ever see complete
    ones. Re-applying the same log gives identical content.
    """
    ensure_utc(spark)
    folder = table or job_folder(spark, data_dir, "stations_upserted")
    merged = merge_current_versions(tables.station_list(spark, data_dir), station_history(spark, data_dir))
    path = next_version_path(spark, folder)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def station_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose area changes when the current version's position replaces the listed one."""
    areas = inputs.areas(spark, data_dir)
    old = inputs.resolved_stations(spark, data_dir).select(
        "site_id", F.col("constituency_id").alias("old_constituency_id"))
    moved = merge_current_versions(tables.station_list(spark, data_dir), station_history(spark, data_dir))
    new = spatial.assign_stations(moved, areas).select(
        "site_id", F.col("constituency_id").alias("new_constituency_id"))
    both = moved.select("site_id").join(old, "site_id", "left").join(new, "site_id", "left")
    return both.where(~F.col("old_constituency_id").eqNullSafe(F.col("new_constituency_id"))) \
        .select("site_id", "old_constituency_id", "new_constituency_id")


def site_positions(stations: DataFrame, intervals: DataFrame) -> DataFrame:
    """Where each site stood and when: ``site_id, valid_from, valid_to, latitude, longitude``.

    The listed position holds until the site's first version, or always if it has none.
    Open ends are null.
    """
    first = intervals.groupBy("site_id").agg(F.min("valid_from").alias("valid_to"))
    listed = stations.dropDuplicates(["site_id"]).join(first, "site_id", "left").select(
        "site_id", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", "latitude", "longitude")
    return listed.unionByName(intervals.select(listed.columns))


def historical_area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly NO2 and PM2.5 means per area, each reading counted where its station stood at the time.

    Positions are placed in areas once, not once per reading. Readings are summed per
    area, year and site before the sites meet.
    """
    positions = site_positions(tables.station_list(spark, data_dir), station_history(spark, data_dir))
    points = positions.where("latitude is not null and longitude is not null").withColumns(
        {"x": F.col("longitude").cast("double"), "y": F.col("latitude").cast("double")})
    areas = inputs.areas(spark, data_dir)
    stays = checked_broadcast(spatial.containing_areas(points, areas, ["site_id", "valid_from", "valid_to"]))
    readings = inputs.clean_readings(spark, data_dir).select("site_id", "date_time", "no2", "pm2_5")
    at = readings["date_time"]
    during = (readings["site_id"] == stays["site_id"]) \
        & (stays["valid_from"].isNull() | (at >= stays["valid_from"])) \
        & (stays["valid_to"].isNull() | (at < stays["valid_to"]))
    per_site = readings.join(stays, during).groupBy("constituency_id", F.year(at).alias("year"), readings["site_id"]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("no2").cast("double")).alias("s_no2"), F.count("no2").alias("n_no2"),
        F.sum(F.col("pm2_5").cast("double")).alias("s_pm2_5"), F.count("pm2_5").alias("n_pm2_5"))
    means = per_site.groupBy("constituency_id", "year").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("n").alias("readings"),
        F.try_divide(F.sum("s_no2"), F.sum("n_no2")).alias("mean_no2"),
        F.try_divide(F.sum("s_pm2_5"), F.sum("n_pm2_5")).alias("mean_pm2_5"))
    names = areas.select("constituency_id", "constituency_name").distinct()
    return means.join(names, "constituency_id").select(
        "constituency_id", "constituency_name", "year", "stations", "readings", "mean_no2", "mean_pm2_5")



_HISTORY_SQL = """
h0 AS (
    SELECT site_id, valid_from, max_by(change_id, change_id) AS change_id,
           max_by(station_name, change_id) AS station_name, max_by(latitude, change_id) AS latitude,
           max_by(longitude, change_id) AS longitude
    FROM (SELECT DISTINCT * FROM station_versions) v GROUP BY 1, 2),
h AS (
    SELECT site_id, CAST(valid_from AS TIMESTAMP) AS valid_from,
           CAST(lead(valid_from) OVER (PARTITION BY site_id ORDER BY valid_from) AS TIMESTAMP) AS valid_to,
           change_id, station_name, latitude, longitude
    FROM h0)"""

STATION_HISTORY_SQL = f"""
WITH {_HISTORY_SQL}
SELECT *, valid_to IS NULL AS is_current FROM h
"""

ASOF_STATION_READINGS_SQL = f"""
WITH {_HISTORY_SQL}
SELECT r.reading_id, r.site_id, r.date_time, r.no2, h.change_id, h.station_name, h.latitude, h.longitude
FROM clean_readings r JOIN h ON r.site_id = h.site_id
 AND r.date_time >= h.valid_from AND (h.valid_to IS NULL OR r.date_time < h.valid_to)
"""

UPSERT_STATIONS_SQL = f"""
WITH {_HISTORY_SQL},
t AS (SELECT DISTINCT site_id, station_name, latitude, longitude FROM station_list),
c AS (SELECT * FROM h WHERE valid_to IS NULL)
SELECT coalesce(c.site_id, t.site_id) AS site_id,
       CASE WHEN c.site_id IS NOT NULL THEN c.station_name ELSE t.station_name END AS station_name,
       CASE WHEN c.site_id IS NOT NULL THEN c.latitude ELSE t.latitude END AS latitude,
       CASE WHEN c.site_id IS NOT NULL THEN c.longitude ELSE t.longitude END AS longitude,
       CASE WHEN c.site_id IS NOT NULL THEN 'version' ELSE 'list' END AS source
FROM t FULL OUTER JOIN c ON t.site_id = c.site_id
"""

STATION_REASSIGNMENTS_SQL = f"""
WITH {_HISTORY_SQL},
t AS (SELECT DISTINCT site_id, station_name, latitude, longitude FROM station_list),
c AS (SELECT * FROM h WHERE valid_to IS NULL),
up AS (
    SELECT coalesce(c.site_id, t.site_id) AS site_id,
           CASE WHEN c.site_id IS NOT NULL THEN c.latitude ELSE t.latitude END AS latitude,
           CASE WHEN c.site_id IS NOT NULL THEN c.longitude ELSE t.longitude END AS longitude
    FROM t FULL OUTER JOIN c ON t.site_id = c.site_id),
up_hits AS (
    SELECT p.site_id, e.constituency_id, e.part_key,
           sum(CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
                     AND p.longitude < e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM up p CROSS JOIN bf_edges e
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    GROUP BY ALL),
new_area AS (SELECT DISTINCT site_id, constituency_id FROM up_hits WHERE crossings % 2 = 1 AND NOT on_edge)
SELECT up.site_id, o.constituency_id AS old_constituency_id, n.constituency_id AS new_constituency_id
FROM up LEFT JOIN resolved_stations o ON o.site_id = up.site_id
LEFT JOIN new_area n ON n.site_id = up.site_id
WHERE o.constituency_id IS DISTINCT FROM n.constituency_id
"""

HISTORICAL_AREA_MEANS_SQL = f"""
WITH {_HISTORY_SQL},
p AS (
    SELECT site_id, valid_from, valid_to, latitude, longitude FROM h
    UNION ALL
    SELECT l.site_id, NULL, (SELECT min(valid_from) FROM h WHERE h.site_id = l.site_id), l.latitude, l.longitude
    FROM (SELECT DISTINCT site_id, latitude, longitude FROM station_list) l),
p_hits AS (
    SELECT p.site_id, p.valid_from, p.valid_to, e.constituency_id, e.part_key,
           sum(CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
                     AND p.longitude < e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM p CROSS JOIN bf_edges e
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    GROUP BY ALL),
stays AS (SELECT DISTINCT site_id, valid_from, valid_to, constituency_id FROM p_hits
          WHERE crossings % 2 = 1 AND NOT on_edge)
SELECT s.constituency_id, c.constituency_name, CAST(year(r.date_time) AS INTEGER) AS year,
       count(DISTINCT r.site_id) AS stations, count(*) AS readings, avg(r.no2) AS mean_no2, avg(r.pm2_5) AS mean_pm2_5
FROM clean_readings r JOIN stays s ON r.site_id = s.site_id
 AND (s.valid_from IS NULL OR r.date_time >= s.valid_from) AND (s.valid_to IS NULL OR r.date_time < s.valid_to)
JOIN constituency_list c ON c.constituency_id = s.constituency_id
GROUP BY 1, 2, 3
"""
