"""Air quality of whole areas and regions: spells that spread over stations, a map between
the stations, and percentiles for any period."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake import schemas
from aqlake.operators.components import connected_sets
from aqlake.operators.joins import checked_broadcast
from aqlake.operators.proximity import AXES, EARTH_KM, chord, cube, cubes_around, great_circle
from aqlake.operators.spatial import boundary_edges, containing_areas, station_points
from aqlake.plans import inputs
from aqlake.plans.site_series import annual_site_means, daily_site_summary
from aqlake.session import checkpoint_root, job_folder
from aqlake.sources import tables
from aqlake.sources.storage import merge_changes, merged_rows, path_exists, signature

CELLS_AT_ONCE, STATIONS_AT_ONCE = 512, 4_096
SKETCH_SIZE = 2_000  # a rank is then off by about a quarter of a per cent of all values
DAY_SUMMARIES = "constituency_id bigint, day date, n bigint, sketch binary"


def regional_episodes(spark: SparkSession, data_dir: str, limit: float = 50.0, reach: float = 5.0) -> DataFrame:
    """Spells of daily mean PM10 above ``limit`` at several stations.

    Bad days belong together if they are at most one day and ``reach`` km apart, directly or
    through others. Stations in one small cube are all within reach of each other, so a cube
    and a day make one node, however many stations it has. Only stations with a bad day are
    compared, with those of the same and the next day in the cubes around.
    """
    checkpoint_root(spark)
    stations = station_points(tables.station_list(spark, data_dir)).select("site_id", "latitude", "longitude")
    bad = daily_site_summary(spark, data_dir).where(F.col("pm10_mean") > limit).select("site_id", "day", "pm10_mean")
    width = chord(reach) / math.sqrt(3) * (1 - 1e-9)
    node = F.struct("day", *AXES).alias("node")
    bad = bad.join(stations.select("*", *cube(width)), "site_id").select("site_id", "day", "pm10_mean", "latitude", "longitude", node).checkpoint()

    links = links_between_cubes(bad, reach)
    nodes = bad.select("node").distinct()
    following = nodes.select(F.col("node").alias("a"), F.struct(F.date_add("node.day", 1).alias("day"), *(F.col(f"node.{axis}") for axis in AXES)).alias("b")) \
        .join(nodes.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    sets = connected_sets(links.unionByName(following))
    members = bad.join(sets, "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_site = members.groupBy("root", "site_id").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count("*").alias("days"), F.max("pm10_mean").alias("peak"))
    return per_site.groupBy("root").agg(
        F.min(F.struct("first", "site_id")).alias("begin"), F.max("last").alias("last_day"), F.count("*").alias("sites"),
        F.sum("days").alias("site_days"), F.max("peak").alias("peak")).where("sites > 1").select(
        F.col("begin.first").alias("first_day"), F.col("begin.site_id").alias("first_site"), "last_day", "sites", "site_days", "peak")


def links_between_cubes(bad: DataFrame, reach: float) -> DataFrame:
    """Nodes ``a, b`` in different cubes that have bad days at most one day and ``reach`` km apart; one way round for two days.

    ``bad`` has ``latitude, longitude`` and ``node`` (``day`` and cube) of each site's bad days.
    """
    # Reach is the diagonal of a cube, so it ends at most two cubes away along each axis.
    beside = cubes_around(bad.select("node.*"), 2)
    asking = bad.select(F.col("node").alias("a"), "latitude", "longitude", "node.*").join(beside, list(AXES)) \
        .withColumn("day", F.explode(F.array("day", F.date_add("day", 1))))
    others = bad.select(F.col("node").alias("b"), "node.day", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *(F.col(f"node.{axis}").alias(f"_other{axis}") for axis in AXES))
    return asking.join(others, ["day", *(f"_other{axis}" for axis in AXES)]) \
        .where(great_circle(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) <= reach).select("a", "b").distinct()


def map_cells(areas: DataFrame) -> DataFrame:
    """Cells of a hundredth of a degree whose centre lies in an area: ``cell_x, cell_y, constituency_id``."""
    number = lambda value: F.floor(value * 100).cast("long")
    boxes = boundary_edges(areas).groupBy("constituency_id").agg(*(f(c).alias(f.__name__ + c) for c in ("x1", "y1") for f in (F.min, F.max)))
    cells = boxes.withColumn("cell_x", F.explode(F.sequence(number(F.col("minx1")), number(F.col("maxx1"))))) \
        .withColumn("cell_y", F.explode(F.sequence(number(F.col("miny1")), number(F.col("maxy1"))))).select("cell_x", "cell_y").distinct()
    centres = cells.withColumn("x", (F.col("cell_x") + 0.5) / 100).withColumn("y", (F.col("cell_y") + 0.5) / 100)
    return containing_areas(centres, areas, ["cell_x", "cell_y"])


def _weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums for one block of cells over one block of stations."""
    for batch in batches:
        for year, cells, stations in zip(batch["year"], batch["cells"], batch["stations"]):
            x, y = (np.array([c[name] for c in cells], np.int64) for name in ("cell_x", "cell_y"))
            lat, lon, value = (np.array([s[name] for s in stations], float) for name in ("latitude", "longitude", "value"))
            there = np.radians((y + 0.5) / 100)[:, None], np.radians((x + 0.5) / 100)[:, None]
            here = np.radians(lat), np.radians(lon)
            part = np.sin((here[0] - there[0]) / 2) ** 2 + np.cos(here[0]) * np.cos(there[0]) * np.sin((here[1] - there[1]) / 2) ** 2
            distance = 2 * EARTH_KM * np.arcsin(np.sqrt(part))
            at_centre = distance == 0
            weight = np.where(at_centre, 0.0, 1 / np.where(at_centre, 1.0, distance) ** 2)
            yield pd.DataFrame({"year": year, "cell_x": x, "cell_y": y, "weighted": weight @ value, "weight": weight.sum(1),
                                "exact": at_centre @ value, "exact_n": at_centre.sum(1)})


def no2_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean NO2 of every map cell: all stations' means, weighed by one over the squared distance.

    The cells are fixed by the areas and are the questions put to all stations. Both sides
    are packed into blocks, every block of cells meets every block of stations, and only sums
    leave the tasks. A cell with stations exactly at its centre has their mean.
    """
    checkpoint_root(spark)
    cells = map_cells(inputs.areas(spark, data_dir)).checkpoint()
    stations = station_points(tables.station_list(spark, data_dir)).select("site_id", "latitude", "longitude")
    values = annual_site_means(spark, data_dir).where(F.col("mean_no2").isNotNull()).select("site_id", "year", F.col("mean_no2").alias("value")) \
        .join(stations, "site_id").checkpoint()
    blocks, parts = (max(1, math.ceil(rows.count() / size)) for rows, size in ((cells, CELLS_AT_ONCE), (values, STATIONS_AT_ONCE)))
    packed = cells.groupBy(F.pmod(F.xxhash64("cell_x", "cell_y"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("cell_x", "cell_y")).alias("cells"))
    asked = values.groupBy("year", F.pmod(F.xxhash64("site_id"), F.lit(parts)).alias("part")).agg(F.collect_list(F.struct("latitude", "longitude", "value")).alias("stations")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    sums = asked.join(packed, "block").select("year", "cells", "stations").mapInPandas(
        _weigh, "year int, cell_x long, cell_y long, weighted double, weight double, exact double, exact_n long")
    no2 = F.when(F.sum("exact_n") > 0, F.try_divide(F.sum("exact"), F.sum("exact_n"))).otherwise(F.try_divide(F.sum("weighted"), F.sum("weight")))
    return sums.groupBy("year", "cell_x", "cell_y").agg(no2.alias("no2")).join(cells, ["cell_x", "cell_y"]).select("year", "cell_x", "cell_y", "constituency_id", "no2")


def summarise_days(spark: SparkSession, table: str, readings: DataFrame, stations: DataFrame) -> None:
    """Add a summary of the NO2 values of each area and day in ``readings`` to a table.

    ``readings`` holds whole days: a day that comes again replaces its summary. Earlier days'
    readings aren't needed.
    """
    placed = readings.where(F.col("no2").isNotNull()).join(checked_broadcast(stations.select("site_id", "constituency_id")), "site_id")
    daily = placed.groupBy("constituency_id", F.to_date("date_time").alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_float("no2", F.lit(SKETCH_SIZE)).alias("sketch"))
    merge_changes(spark, table, daily, ["constituency_id", "day"])


def day_summaries(spark: SparkSession, table: str) -> DataFrame:
    """All stored summaries: ``constituency_id, day, n, sketch``."""
    return merged_rows(spark, table, DAY_SUMMARIES, ["constituency_id", "day"])


def percentiles(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Percentiles of all values behind the summaries that share ``keys``, from the summaries alone."""
    merged = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_float("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*keys, "n", *(F.kll_sketch_get_quantile_float("sketch", F.lit(q).cast("double")).cast("double").alias(name)
                                       for name, q in (("p50", 0.5), ("p95", 0.95), ("p98", 0.98))))


def area_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """NO2 percentiles of each area by calendar month and year, from stored daily summaries.

    The readings are only read if no summaries of the folder's present files are stored yet.
    """
    names = (schemas.RAW_READINGS, *inputs.STATION_INPUTS)
    state = signature(spark, [tables.table_path(data_dir, name) for name in names])
    table = job_folder(spark, data_dir, f"area_days_{hashlib.sha256(repr(state).encode()).hexdigest()[:16]}")
    if not path_exists(spark, f"{table}/v=000001/_SUCCESS"):
        summarise_days(spark, table, inputs.clean_readings(spark, data_dir), inputs.resolved_stations(spark, data_dir))
    periods = F.inline(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "year"))))
    return percentiles(day_summaries(spark, table).select("constituency_id", "n", "sketch", periods), ["constituency_id", "period", "period_start"])


REGIONAL_EPISODES_SQL = """
WITH p AS (SELECT DISTINCT site_id, radians(latitude) AS lat, radians(longitude) AS lon FROM station_list
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
bad AS (SELECT r.site_id, CAST(date_time AS DATE) AS day, avg(pm10) AS v, any_value(lat) AS lat, any_value(lon) AS lon
        FROM clean_readings r JOIN p ON p.site_id = r.site_id GROUP BY 1, 2 HAVING avg(pm10) > 50),
links AS (SELECT a.site_id AS s1, a.day AS d1, b.site_id AS s2, b.day AS d2 FROM bad a JOIN bad b ON abs(a.day - b.day) <= 1
          AND 2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 5),
reached AS (SELECT site_id AS s, day AS d, site_id AS s2, day AS d2 FROM bad
            UNION SELECT r.s, r.d, l.s2, l.d2 FROM reached r JOIN links l ON l.s1 = r.s2 AND l.d1 = r.d2),
sets AS (SELECT s, d, min({'d': d2, 's': s2}) AS root FROM reached GROUP BY 1, 2)
SELECT root.d AS first_day, root.s AS first_site, max(day) AS last_day, count(DISTINCT site_id) AS sites, count(*) AS site_days, max(v) AS peak
FROM bad JOIN sets ON s = site_id AND d = day GROUP BY root HAVING count(DISTINCT site_id) > 1
"""

NO2_MAP_SQL = """
WITH box AS (SELECT CAST(floor(min(x1) * 100) AS BIGINT) AS x0, CAST(floor(max(x1) * 100) AS BIGINT) AS x9,
                    CAST(floor(min(y1) * 100) AS BIGINT) AS y0, CAST(floor(max(y1) * 100) AS BIGINT) AS y9 FROM bf_edges),
cells AS (SELECT cell_x, cell_y, (cell_x + 0.5::DOUBLE) / 100 AS x, (cell_y + 0.5::DOUBLE) / 100 AS y
          FROM (SELECT unnest(range(x0, x9 + 1)) AS cell_x, y0, y9 FROM box) a, LATERAL (SELECT unnest(range(y0, y9 + 1)) AS cell_y) b),
hits AS (
    SELECT cell_x, cell_y, x, y, constituency_id, part_key,
           sum(CASE WHEN (y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS crossings,
           bool_or((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
    FROM cells CROSS JOIN bf_edges GROUP BY ALL),
placed AS (SELECT DISTINCT cell_x, cell_y, radians(x) AS lon, radians(y) AS lat, constituency_id FROM hits WHERE crossings % 2 = 1 AND NOT on_edge),
v AS (SELECT CAST(year(date_time) AS INTEGER) AS year, r.site_id, avg(no2) AS v, any_value(radians(latitude)) AS lat, any_value(radians(longitude)) AS lon
      FROM clean_readings r JOIN bf_points p ON p.site_id = r.site_id WHERE no2 IS NOT NULL GROUP BY 1, 2),
d AS (SELECT year, cell_x, cell_y, constituency_id, v, asin(sqrt(pow(sin((v.lat - c.lat) / 2), 2)
             + cos(v.lat) * cos(c.lat) * pow(sin((v.lon - c.lon) / 2), 2))) AS d FROM placed c CROSS JOIN v)
SELECT year, cell_x, cell_y, constituency_id,
       coalesce(avg(v) FILTER (WHERE d = 0), sum(v / (d * d)) FILTER (WHERE d > 0) / sum(1 / (d * d)) FILTER (WHERE d > 0)) AS no2
FROM d GROUP BY ALL
"""
