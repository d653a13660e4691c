"""The derived inputs most jobs start from, built from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake import schemas
from aqlake.operators import cleaning, spatial
from aqlake.session import ensure_utc
from aqlake.sources import tables
from aqlake.sources.storage import signature


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the folder's raw export (see :mod:`aqlake.operators.cleaning`)."""
    ensure_utc(spark)
    return cleaning.clean_readings(tables.raw_readings(spark, data_dir))


def kept_readings(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Typed rows that cleaning keeps, copies not yet collapsed.

    Enough for aggregates that copies cannot change (max, min, distinct counts),
    which then skip the de-duplicating shuffle. With a ``year``, rows whose time text
    lies more than a day outside it are skipped in the Parquet scan; the exact year is
    still for the caller to select, since offsets move times across its ends.
    """
    ensure_utc(spark)
    raw = tables.raw_readings(spark, data_dir)
    if year is not None:
        raw = raw.where(F.col("date_time").between(f"{year - 1:04d}-12-31", f"{year + 1:04d}-01-02~"))
    return cleaning.kept_readings(raw)


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed areas with their boundary geometry."""
    return spatial.load_boundaries(tables.boundary_files(spark, data_dir),
                                   tables.constituency_list(spark, data_dir))


# Resolved stations are a small dimension that most jobs join; it is kept on
# the executors once per session and input version (recomputed from lineage if
# an executor is lost) instead of re-running the spatial join in every job.
_STATION_CACHE: dict[tuple, DataFrame] = {}
STATION_INPUTS = (schemas.STATION_LIST, schemas.BOUNDARY_FILES, schemas.CONSTITUENCY_LIST)


def resolved_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations placed in the area that strictly contains them."""
    version = signature(spark, [tables.table_path(data_dir, t) for t in STATION_INPUTS])
    key = (spark.sparkContext.applicationId, data_dir, version)
    cached = _STATION_CACHE.get(key)
    if cached is None:
        stations = spatial.assign_stations(tables.station_list(spark, data_dir), areas(spark, data_dir))
        cached = stations.persist()
        for (application, *_), old in _STATION_CACHE.items():
            if application == key[0]:  # frames of a stopped session went with it
                old.unpersist()
        _STATION_CACHE.clear()
        _STATION_CACHE[key] = cached
    return cached


# DuckDB statements that state the same derived inputs independently, as common
# table expressions over the input tables. Tests put them in front of a query's
# own SQL. Measures: the fifteen names in aqlake.schemas.MEASURES.
_MEASURE_CASTS = ",\n           ".join(
    f'CAST(CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS FLOAT) AS "{m}"'
    for m in ("nox", "no2", "no", "pm10", "o3", "temperature", "nvpm10", "vpm10",
              "nvpm2_5", "pm2_5", "vpm2_5", "co", "rh", "pressure", "so2")
)


def clean_readings_sql(name: str, export: str) -> str:
    """The cleaned rows of an export table, as a named expression."""
    return f"""
{name} AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT object_id2 AS reading_id, site_id,
           CAST(date_trunc('second', timezone('UTC', try_strptime(date_time,
                ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M:%S%z',
                 '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S.%f%z']))) AS TIMESTAMP) AS date_time,
           {_MEASURE_CASTS},
           row_number() OVER (PARTITION BY object_id2) AS copy_no
        FROM {export} WHERE site_id IS NOT NULL) r
    WHERE copy_no = 1
      AND date_time BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2023-10-22 00:00:00'
)"""


CLEAN_READINGS_SQL = clean_readings_sql("clean_readings", "raw_readings")

# Point in polygon by brute force: every station against every edge, crossing
# decided by the x-intercept of the edge at the station's latitude.
RESOLVED_STATIONS_SQL = """
bf_files AS (
    SELECT replace(regexp_replace(file_name, '\\.geojson$', ''), '_', ' ') AS area_name,
           CAST(content AS JSON) AS j
    FROM boundary_files
),
bf_geoms AS (
    SELECT area_name, j->>'type' AS gtype, j->'coordinates' AS coords
    FROM bf_files WHERE j->>'type' IN ('Polygon', 'MultiPolygon')
    UNION ALL
    SELECT area_name, j->'geometry'->>'type', j->'geometry'->'coordinates'
    FROM bf_files WHERE j->>'type' = 'Feature'
    UNION ALL
    SELECT area_name, f->'geometry'->>'type', f->'geometry'->'coordinates'
    FROM (SELECT area_name, unnest(CAST(j->'features' AS JSON[])) AS f
          FROM bf_files WHERE j->>'type' = 'FeatureCollection') fc
),
bf_parts AS (
    SELECT area_name, rings, row_number() OVER () AS part_key FROM (
        SELECT area_name, CAST(coords AS DOUBLE[][][]) AS rings FROM bf_geoms WHERE gtype = 'Polygon'
        UNION ALL
        SELECT area_name, unnest(CAST(coords AS DOUBLE[][][][])) FROM bf_geoms WHERE gtype = 'MultiPolygon'
    ) p
),
bf_rings AS (SELECT area_name, part_key, unnest(rings) AS ring FROM bf_parts),
bf_edges AS (
    SELECT c.constituency_id, part_key,
           ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT area_name, part_key, ring, unnest(range(1, len(ring))) AS i FROM bf_rings) r
    JOIN constituency_list c ON c.constituency_name = r.area_name
),
bf_points AS (
    SELECT DISTINCT site_id, station_name, latitude, longitude FROM station_list
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
bf_hits AS (
    SELECT p.site_id, e.constituency_id, e.part_key,
           sum(CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
                     AND p.longitude < e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM bf_points p CROSS JOIN bf_edges e
    GROUP BY ALL
),
resolved_stations AS (
    SELECT DISTINCT p.site_id, p.station_name, h.constituency_id, p.latitude, p.longitude
    FROM bf_points p JOIN bf_hits h ON h.site_id = p.site_id
    WHERE h.crossings % 2 = 1 AND NOT h.on_edge
)"""
