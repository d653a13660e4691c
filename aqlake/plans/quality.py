"""Cleaning job, rejected rows, profiles, constraint checks and station
coverage reports: what is dropped or doubtful, and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake import schemas
from aqlake.functions.naming import normal_name
from aqlake.operators import cleaning, profiling, spatial
from aqlake.plans import inputs
from aqlake.session import ensure_utc, job_folder
from aqlake.sources import files, tables


def clean_readings_job(spark: SparkSession, data_dir: str, output: str | None = None,
                       profile: bool = True) -> DataFrame:
    """Clean the raw export and write it as a headered CSV folder.

    Steps: profile the rows that have a site, before the time crop (one pass:
    type, present values and moments per column, written to
    ``<output>/profile``; ``profile_numeric`` and ``profile_columns`` give the
    full reports), drop the always-empty ``object_id``, parse, crop and
    collapse copies, then replace ``<output>/readings_csv``. Returns the
    readings read back from the CSV.
    """
    ensure_utc(spark)
    out = output or job_folder(spark, data_dir, "clean_readings")
    raw = tables.raw_readings(spark, data_dir)
    if profile:
        with_site = raw.where(F.col("site_id").isNotNull())
        files.parquet_sink(profiling.quick_profile(with_site), f"{out}/profile")
    clean = cleaning.clean_readings(raw)
    files.csv_sink(clean, f"{out}/readings_csv")
    return files.csv_scan(spark, f"{out}/readings_csv", schemas.READINGS_SCHEMA, by_name=False)


def clean_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw rows that cleaning drops, with the first reason, written to a
    quarantine folder beside the clean output and read back."""
    ensure_utc(spark)
    out = output or job_folder(spark, data_dir, "clean_readings")
    rejects = cleaning.clean_rejects(tables.raw_readings(spark, data_dir))
    files.parquet_sink(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric raw column, rows with a site, before cropping."""
    raw = tables.raw_readings(spark, data_dir).where(F.col("site_id").isNotNull())
    cols = ["object_id2", "site_id", "object_id"] + schemas.MEASURES
    return profiling.profile_numeric(raw, cols)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type and present-value count of every raw column, rows with a site."""
    raw = tables.raw_readings(spark, data_dir).where(F.col("site_id").isNotNull())
    return profiling.profile_columns(raw)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and length violations of the four tables before loading."""
    ensure_utc(spark)
    readings = cleaning.kept_readings(tables.raw_readings(spark, data_dir))
    stations = tables.station_list(spark, data_dir)
    areas = tables.constituency_list(spark, data_dir)
    measures = tables.measure_list(spark, data_dir)
    parts = [
        profiling.constraint_counts("readings", readings, "reading_id", ["reading_id", "site_id"], {}),
        profiling.constraint_counts("stations", stations, "site_id", ["site_id"],
                                    {"station_name": schemas.NAME_LIMIT}),
        profiling.constraint_counts("constituencies", areas, "constituency_id", ["constituency_id"],
                                    {"constituency_name": schemas.NAME_LIMIT}),
        profiling.constraint_counts("measures", measures, "measure", ["measure"],
                                    {"measure": schemas.NAME_LIMIT, "desc": schemas.DESCRIPTION_LIMIT,
                                     "unit": schemas.NAME_LIMIT}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def boundary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure, ring closure and name matching of every boundary file."""
    return spatial.boundary_checks(tables.boundary_files(spark, data_dir),
                                   tables.constituency_list(spark, data_dir))


def unassigned_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations in no area, with the reason."""
    return spatial.unassigned_stations(tables.station_list(spark, data_dir), inputs.areas(spark, data_dir))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with clean readings but no resolved station.

    Readings are reduced to one row per site first; copies do not change the
    time span, but the count needs them collapsed.
    """
    per_site = inputs.clean_readings(spark, data_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"))
    resolved = inputs.resolved_stations(spark, data_dir).select("site_id")
    listed = tables.station_list(spark, data_dir).select("site_id").distinct() \
        .withColumn("listed", F.lit(True))
    orphans = per_site.join(resolved, "site_id", "left_anti")
    return orphans.join(listed, "site_id", "left").select(
        "site_id", "readings", F.coalesce("listed", F.lit(False)).alias("listed"),
        "first_time", "last_time")


def station_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised station names shared by several sites or spelled several ways."""
    stations = tables.station_list(spark, data_dir).dropDuplicates(["site_id"]) \
        .where(F.col("station_name").isNotNull())
    named = stations.select(normal_name("station_name").alias("normal_name"), "site_id", "station_name")
    grouped = named.groupBy("normal_name").agg(
        F.count_distinct("site_id").alias("sites"),
        F.count_distinct("station_name").alias("spellings"),
        F.array_sort(F.collect_set("site_id")).alias("site_ids"))
    return grouped.where((F.col("sites") > 1) | (F.col("spellings") > 1))


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed station with its area, reading count and reporting span."""
    stations = tables.station_list(spark, data_dir).dropDuplicates(["site_id"]) \
        .select("site_id", "station_name")
    resolved = inputs.resolved_stations(spark, data_dir).select("site_id", "constituency_id")
    names = tables.constituency_list(spark, data_dir).select("constituency_id", "constituency_name")
    per_site = inputs.clean_readings(spark, data_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"))
    return (
        stations.join(resolved, "site_id", "left")
        .join(names, "constituency_id", "left")
        .join(per_site, "site_id", "left")
        .select("site_id", "station_name", "constituency_id", "constituency_name",
                F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                "first_time", "last_time")
    )


UNASSIGNED_STATIONS_SQL = """
SELECT DISTINCT s.site_id, s.station_name, s.latitude, s.longitude,
       CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'missing_coordinate'
            WHEN EXISTS (SELECT 1 FROM bf_hits h WHERE h.site_id = s.site_id AND h.on_edge) THEN 'on_boundary'
            ELSE 'outside' END AS reason
FROM station_list s
WHERE s.site_id NOT IN (SELECT site_id FROM resolved_stations)
"""

ORPHAN_READINGS_SQL = """
SELECT r.site_id, count(*) AS readings,
       EXISTS (SELECT 1 FROM station_list l WHERE l.site_id = r.site_id) AS listed,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM clean_readings r
WHERE r.site_id NOT IN (SELECT site_id FROM resolved_stations)
GROUP BY r.site_id
"""

STATION_NAME_COLLISIONS_SQL = """
WITH s AS (SELECT DISTINCT site_id, station_name FROM station_list WHERE station_name IS NOT NULL),
n AS (SELECT lower(trim(station_name, ' ' || chr(9) || chr(10) || chr(13))) AS normal_name, site_id, station_name FROM s)
SELECT normal_name, count(DISTINCT site_id) AS sites, count(DISTINCT station_name) AS spellings,
       list_sort(list_distinct(list(site_id))) AS site_ids
FROM n GROUP BY 1 HAVING count(DISTINCT site_id) > 1 OR count(DISTINCT station_name) > 1
"""

STATION_CATALOG_SQL = """
WITH s AS (SELECT DISTINCT site_id, station_name FROM station_list),
p AS (SELECT site_id, count(*) AS readings, min(date_time) AS first_time, max(date_time) AS last_time
      FROM clean_readings GROUP BY 1)
SELECT s.site_id, s.station_name, r.constituency_id, c.constituency_name,
       coalesce(p.readings, 0) AS readings, p.first_time, p.last_time
FROM s LEFT JOIN resolved_stations r ON r.site_id = s.site_id
LEFT JOIN constituency_list c ON c.constituency_id = r.constituency_id
LEFT JOIN p ON p.site_id = s.site_id
"""

CLEAN_REJECTS_SQL = """
WITH r AS (
    SELECT DISTINCT object_id2, site_id, date_time,
           CAST(date_trunc('second', timezone('UTC', try_strptime(date_time,
                ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M:%S%z',
                 '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S.%f%z']))) AS TIMESTAMP) AS t
    FROM raw_readings)
SELECT object_id2, site_id, date_time,
       CASE WHEN site_id IS NULL THEN 'no_site'
            WHEN t IS NULL THEN 'bad_time'
            ELSE 'out_of_range' END AS reason
FROM r
WHERE site_id IS NULL OR t IS NULL
   OR t < TIMESTAMP '2015-01-01 00:00:00' OR t > TIMESTAMP '2023-10-22 00:00:00'
"""

PROFILE_NUMERIC_SQL = """
WITH r AS (
    SELECT CAST(object_id2 AS DOUBLE) AS object_id2, CAST(site_id AS DOUBLE) AS site_id, object_id,
           nox, no2, "no", pm10, o3, temperature, nvpm10, vpm10, nvpm2_5, pm2_5, vpm2_5, co, rh,
           pressure, so2
    FROM raw_readings WHERE site_id IS NOT NULL),
l AS (SELECT * FROM (UNPIVOT r ON COLUMNS(*) INTO NAME column_name VALUE value) u WHERE NOT isnan(value)),
names AS (SELECT unnest(['object_id2', 'site_id', 'object_id', 'nox', 'no2', 'no', 'pm10', 'o3',
                         'temperature', 'nvpm10', 'vpm10', 'nvpm2_5', 'pm2_5', 'vpm2_5', 'co', 'rh',
                         'pressure', 'so2']) AS column_name),
s AS (
    SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
           min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS max
    FROM l GROUP BY 1)
SELECT n.column_name, coalesce(s.count, 0) AS count, s.mean, s.stddev, s.min, s.p25, s.p50, s.p75, s.max
FROM names n LEFT JOIN s USING (column_name)
"""

CLEAN_READINGS_JOB_SQL = """
SELECT * FROM clean_readings
"""

_KEPT_READINGS_SQL = """
kept AS (
    SELECT object_id2 AS reading_id, site_id FROM raw_readings
    WHERE site_id IS NOT NULL
      AND CAST(date_trunc('second', timezone('UTC', try_strptime(date_time,
              ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M:%S%z',
               '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S.%f%z']))) AS TIMESTAMP)
          BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2023-10-22 00:00:00')"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {_KEPT_READINGS_SQL}
SELECT 'readings' AS table_name, 'duplicate_key' AS rule, 'reading_id' AS column_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM kept WHERE reading_id IS NOT NULL
                                         GROUP BY reading_id HAVING count(*) > 1) d) AS violations
UNION ALL SELECT 'readings', 'not_null', 'reading_id', (SELECT count(*) FROM kept WHERE reading_id IS NULL)
UNION ALL SELECT 'readings', 'not_null', 'site_id', (SELECT count(*) FROM kept WHERE site_id IS NULL)
UNION ALL SELECT 'stations', 'duplicate_key', 'site_id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM station_list WHERE site_id IS NOT NULL
                                         GROUP BY site_id HAVING count(*) > 1) d)
UNION ALL SELECT 'stations', 'not_null', 'site_id', (SELECT count(*) FROM station_list WHERE site_id IS NULL)
UNION ALL SELECT 'stations', 'max_length', 'station_name',
       (SELECT count(*) FROM station_list WHERE length(station_name) > 45)
UNION ALL SELECT 'constituencies', 'duplicate_key', 'constituency_id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM constituency_list
                                         WHERE constituency_id IS NOT NULL
                                         GROUP BY constituency_id HAVING count(*) > 1) d)
UNION ALL SELECT 'constituencies', 'not_null', 'constituency_id',
       (SELECT count(*) FROM constituency_list WHERE constituency_id IS NULL)
UNION ALL SELECT 'constituencies', 'max_length', 'constituency_name',
       (SELECT count(*) FROM constituency_list WHERE length(constituency_name) > 45)
UNION ALL SELECT 'measures', 'duplicate_key', 'measure',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM measure_list WHERE measure IS NOT NULL
                                         GROUP BY measure HAVING count(*) > 1) d)
UNION ALL SELECT 'measures', 'not_null', 'measure', (SELECT count(*) FROM measure_list WHERE measure IS NULL)
UNION ALL SELECT 'measures', 'max_length', 'measure', (SELECT count(*) FROM measure_list WHERE length(measure) > 45)
UNION ALL SELECT 'measures', 'max_length', 'desc', (SELECT count(*) FROM measure_list WHERE length("desc") > 256)
UNION ALL SELECT 'measures', 'max_length', 'unit', (SELECT count(*) FROM measure_list WHERE length(unit) > 45)
"""

# Per raw column in table order: (position, name, stored type); the fifteen
# measures follow the four leading columns.
_RAW_COLUMNS = [("object_id2", "bigint"), ("date_time", "string"), ("site_id", "bigint"),
                ("object_id", "double")] + [(m, "double") for m in schemas.MEASURES]

PROFILE_COLUMNS_SQL = "WITH r AS (SELECT * FROM raw_readings WHERE site_id IS NOT NULL)\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    + (f'count("{c}") FILTER (WHERE NOT isnan("{c}"))' if t == "double" else f'count("{c}")')
    + " AS present, count(*) AS rows FROM r"
    for i, (c, t) in enumerate(_RAW_COLUMNS))

BOUNDARY_CHECKS_SQL = """
WITH f AS (
    SELECT file_name, replace(regexp_replace(file_name, '\\.geojson$', ''), '_', ' ') AS area_name,
           CASE WHEN json_valid(content) THEN CAST(content AS JSON) END AS j
    FROM boundary_files),
t AS (
    SELECT file_name, area_name, j,
           CASE j->>'type'
             WHEN 'Polygon' THEN 'Polygon' WHEN 'MultiPolygon' THEN 'MultiPolygon'
             WHEN 'Feature' THEN j->'geometry'->>'type'
             WHEN 'FeatureCollection' THEN CASE WHEN json_array_length(j->'features') = 1
                 THEN j->'features'->0->'geometry'->>'type' ELSE 'MultiPolygon' END
           END AS gtype
    FROM f),
g AS (
    SELECT file_name, area_name, CASE WHEN gtype IN ('Polygon', 'MultiPolygon') THEN gtype END AS geometry_type,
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
    FROM t)
SELECT g.file_name, g.area_name, g.geometry_type,
       CAST(len(g.geometry) AS INTEGER) AS parts,
       CAST(len(flatten(g.geometry)) AS INTEGER) AS rings,
       CAST(list_sum(list_transform(flatten(g.geometry), lambda r: len(r))) AS INTEGER) AS vertices,
       list_bool_and(list_transform(flatten(g.geometry), lambda r: len(r) >= 4 AND r[1] = r[-1])) AS closed,
       c.constituency_id AS matched_id
FROM g LEFT JOIN constituency_list c ON c.constituency_name = g.area_name
"""
