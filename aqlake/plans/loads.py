"""Repeatable loads: the four relational tables, the time-ordered tables,
readings stored by month, and incremental merges of new export batches.

Tables are external catalog tables (or plain folders) under the job's
output folder. Every load replaces what an earlier run wrote, so running it
twice gives identical tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake import schemas
from aqlake.plans import inputs
from aqlake.plans.quality import constraint_violations
from aqlake.session import dataset_tag, ensure_utc, job_folder, spread_shuffles
from aqlake.sources import catalog, files, tables
from aqlake.sources.storage import merge_changes, merged_rows, signature

TABLE_ORDER = ["constituencies", "stations", "measures", "readings"]


def _database(prefix: str, data_dir: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", f"{prefix}_{dataset_tag(data_dir)}".lower())


def relational_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four tables' contents, typed to the relational schema."""
    ensure_utc(spark)
    areas = tables.constituency_list(spark, data_dir).select(
        F.col("constituency_id").cast("long"), F.col("constituency_name").cast("string"))
    stations = inputs.resolved_stations(spark, data_dir).select(
        "site_id", "constituency_id", "station_name", "longitude", "latitude")
    measures = tables.measure_list(spark, data_dir).dropDuplicates(["measure"]).select(
        "measure", F.col("desc").alias("description"), "unit")
    readings = inputs.clean_readings(spark, data_dir)
    return {"constituencies": areas, "stations": stations, "measures": measures, "readings": readings}


RELATIONAL_SCHEMAS = {
    "constituencies": schemas.CONSTITUENCIES_SCHEMA, "stations": schemas.STATIONS_SCHEMA,
    "measures": schemas.MEASURES_SCHEMA, "readings": schemas.READINGS_SCHEMA,
}


def _counts(spark: SparkSession, db: str) -> DataFrame:
    out = None
    for name in TABLE_ORDER:
        t = catalog.table_scan(spark, f"{db}.{name}")
        if name == "readings":
            row = t.agg(F.count(F.lit(1)).alias("rows"), F.min("date_time").alias("first_time"),
                        F.max("date_time").alias("last_time"))
        else:
            row = t.agg(F.count(F.lit(1)).alias("rows"),
                        F.lit(None).cast("timestamp").alias("first_time"),
                        F.lit(None).cast("timestamp").alias("last_time"))
        row = row.select(F.lit(name).alias("table_name"), "rows", "first_time", "last_time")
        out = row if out is None else out.unionByName(row)
    return out


def load_relational(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the schema and four typed tables if absent, check the input rows,
    and replace each table's contents, keeping its definition.

    The counts of :func:`aqlake.plans.quality.constraint_violations` go to
    ``<root>/load_report`` before any table is written. Missing keys and areas that share
    an id stop the load; repeated copies collapse, and over-long names are loaded as given.
    All tables are written to the slot not in use and then switched over, so a load that
    fails leaves them as they were. Returns (table_name, rows) per table.
    """
    root = root or job_folder(spark, data_dir, "relational")
    db = _database("aq_relational", data_dir)
    catalog.create_schema(spark, db, root, RELATIONAL_SCHEMAS)
    files.parquet_sink(constraint_violations(spark, data_dir), f"{root}/load_report")
    clashing_areas = (F.col("rule") == "duplicate_key") & (F.col("table_name") == "constituencies")
    blocking = spark.read.parquet(f"{root}/load_report") \
        .where((clashing_areas | (F.col("rule") == "not_null")) & (F.col("violations") > 0))
    if not blocking.isEmpty():
        raise ValueError(f"load stopped: key or not-null violations, see {root}/load_report")
    frames = relational_frames(spark, data_dir)
    slot = catalog.spare_slot(spark, root, TABLE_ORDER[-1])
    for name in TABLE_ORDER:
        schema = RELATIONAL_SCHEMAS[name]
        files.parquet_sink(frames[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), f"{slot}/{name}")
    for name in TABLE_ORDER:
        catalog.swap_location(spark, f"{db}.{name}", f"{slot}/{name}")
    return _counts(spark, db).select("table_name", "rows")


def loaded_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, DataFrame]:
    """The four tables as the last relational load left them, in this session or an earlier one."""
    db = _database("aq_relational", data_dir)
    catalog.create_schema(spark, db, root or job_folder(spark, data_dir, "relational"), RELATIONAL_SCHEMAS)
    return {name: catalog.table_scan(spark, f"{db}.{name}") for name in TABLE_ORDER}


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four loaded tables, loaded first only if the folder's files have changed since the last load."""
    slot = catalog.current_slot(spark, job_folder(spark, data_dir, "relational"), TABLE_ORDER[-1])
    names = (schemas.RAW_READINGS, schemas.MEASURE_LIST, *inputs.STATION_INPUTS)
    given = signature(spark, [tables.table_path(data_dir, name) for name in names])
    spread_shuffles(spark, sum(size or 0 for _, size, _ in given))
    changed = max(time or 0 for *_, time in given)
    if slot is None or signature(spark, [f"{slot}/{TABLE_ORDER[-1]}/_SUCCESS"])[0][2] <= changed:
        load_relational(spark, data_dir)
    return loaded_tables(spark, data_dir)


def load_timeseries(spark: SparkSession, data_dir: str, root: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Drop and recreate the four tables, readings stored in time order.

    Readings are range-partitioned on (date_time, reading_id) and sorted
    within partitions, so files follow time order and Parquet min/max
    statistics let time filters skip files. Measures keep the column ``desc``.
    Returns (table_name, rows, first_time, last_time).
    """
    root = root or job_folder(spark, data_dir, "timeseries")
    db = _database("aq_timeseries", data_dir)
    frames = relational_frames(spark, data_dir)
    frames["measures"] = frames["measures"].withColumnRenamed("description", "desc")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    for name in TABLE_ORDER:
        if name == "readings":
            catalog.timeseries_table(frames[name], f"{db}.{name}", f"{root}/{name}",
                                     "date_time", "reading_id", partitions)
        else:
            catalog.replace_table_as_select(frames[name], f"{db}.{name}", f"{root}/{name}")
    return _counts(spark, db)


def store_readings_by_month(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write clean readings partitioned by UTC year and month. Returns (year, month, rows) per partition.

    A rerun replaces the folder's contents, so months that a corrected export no longer has
    go as well. After a failed run the folder is incomplete until the next one.

    Rows are range-partitioned on time before the write: every task covers a
    contiguous, evenly sized stretch of time (a busy month is split over
    several tasks instead of landing in one), writes into one or two month
    folders, and its file is time-sorted for min/max skipping.
    """
    folder = folder or job_folder(spark, data_dir, "readings_by_month")
    clean = inputs.clean_readings(spark, data_dir)
    staged = clean.withColumn("year", F.year("date_time")).withColumn("month", F.month("date_time"))
    staged.repartitionByRange("date_time", "reading_id").sortWithinPartitions("date_time") \
        .write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(folder)
    stored = spark.read.parquet(folder)
    return stored.groupBy(F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def merge_batch(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge cleaned readings into a readings table keyed by reading_id. Only rows that are new or differ are stored."""
    merge_changes(spark, table, batch.select(*schemas.READINGS_SCHEMA.names).subtract(merged_readings(spark, table)), ["reading_id"])


def merged_readings(spark: SparkSession, table: str) -> DataFrame:
    """The readings that all batches so far have left in the table."""
    return merged_rows(spark, table, schemas.READINGS_SCHEMA, ["reading_id"])


def merge_new_readings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the folder's export into the readings table and return the table.

    Re-applying the same export changes nothing.
    """
    table = table or job_folder(spark, data_dir, "readings_merged")
    merge_batch(spark, table, inputs.clean_readings(spark, data_dir))
    return merged_readings(spark, table)


STORE_READINGS_BY_MONTH_SQL = """
SELECT CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month,
       count(*) AS rows
FROM clean_readings GROUP BY 1, 2
"""

LOAD_RELATIONAL_SQL = """
SELECT 'constituencies' AS table_name, (SELECT count(*) FROM constituency_list) AS rows
UNION ALL SELECT 'stations', (SELECT count(*) FROM resolved_stations)
UNION ALL SELECT 'measures', (SELECT count(DISTINCT measure) FROM measure_list)
UNION ALL SELECT 'readings', (SELECT count(*) FROM clean_readings)
"""

LOAD_TIMESERIES_SQL = """
SELECT 'constituencies' AS table_name, (SELECT count(*) FROM constituency_list) AS rows,
       CAST(NULL AS TIMESTAMP) AS first_time, CAST(NULL AS TIMESTAMP) AS last_time
UNION ALL SELECT 'stations', (SELECT count(*) FROM resolved_stations), NULL, NULL
UNION ALL SELECT 'measures', (SELECT count(DISTINCT measure) FROM measure_list), NULL, NULL
UNION ALL SELECT 'readings', (SELECT count(*) FROM clean_readings),
                 (SELECT min(date_time) FROM clean_readings), (SELECT max(date_time) FROM clean_readings)
"""

MERGE_NEW_READINGS_SQL = """
SELECT * FROM clean_readings
"""
