"""From users' CSV and GeoJSON files to the five station reports.

:func:`import_files` turns the files into a data folder, which every job of the library
accepts. The reports are answered from the tables that the relational load stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqlake import schemas
from aqlake.functions.timefmt import hour_of, in_year
from aqlake.operators.joins import checked_broadcast
from aqlake.plans import loads, station_queries
from aqlake.session import ensure_utc
from aqlake.sources import files, tables

STATION_FILE = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])
AREA_FILE = T.StructType([
    T.StructField("constituency_id", T.LongType()), T.StructField("constituency_name", T.StringType())])
MEASURE_FILE = T.StructType([T.StructField(name, T.StringType()) for name in ("measure", "desc", "unit")])


def import_files(spark: SparkSession, folder: str, readings: str, measures: str, stations: str, areas: str,
                 boundaries: str, station_columns: list[str] | None = None, area_columns: list[str] | None = None) -> str:
    """Write users' files as the tables of a data folder, replacing earlier ones; returns the folder.

    Readings and measures are CSV with a header. Stations (site_id, station_name, latitude,
    longitude) and areas (constituency_id, constituency_name) are CSV without one; files with
    their columns in another order are read by naming these in that order. The folder
    ``boundaries`` holds one GeoJSON file per area, named after it.
    """
    def ordered(file: T.StructType, columns: list[str] | None) -> T.StructType:
        if columns and sorted(columns) != sorted(file.names):
            raise ValueError(f"expected the columns {file.names} in any order, not {columns}")
        return T.StructType([file[c] for c in columns or file.names])

    imported = {
        schemas.RAW_READINGS: files.csv_scan(spark, readings, schemas.RAW_READINGS_SCHEMA),
        schemas.MEASURE_LIST: files.csv_scan(spark, measures, MEASURE_FILE, multi_line=True),
        schemas.STATION_LIST: files.csv_scan_headerless(spark, stations, ordered(STATION_FILE, station_columns), multi_line=True),
        schemas.CONSTITUENCY_LIST: files.csv_scan_headerless(spark, areas, ordered(AREA_FILE, area_columns), multi_line=True),
        schemas.BOUNDARY_FILES: files.read_text_files(spark, boundaries),
    }
    for name, rows in imported.items():
        files.parquet_sink(rows, tables.table_path(folder, name))
    return folder


def _long(report: str, rows: DataFrame, values: dict[str, str], at_time=None, name=None) -> DataFrame:
    """One row per row and measure: ``values`` maps measures to columns."""
    pairs = F.explode(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in values.items())))
    at_time = F.lit(None).cast("timestamp") if at_time is None else at_time
    return rows.select(F.lit(report).alias("report"), (F.col("station_name") if name is None else F.lit(name)).alias("station_name"),
                       at_time.alias("at_time"), pairs.alias("p")).select("report", "station_name", "at_time", "p.*")


def station_reports(readings: DataFrame, stations: DataFrame, measures: DataFrame, year: int = 2022, hour: int = 8,
                    name: str = "Cinder Parade") -> DataFrame:
    """The five station reports from stored tables, one row per result and measure, with units."""
    in_that_year = in_year("date_time", year)
    highest = readings.where(in_that_year).agg(F.max("nox")).scalar()
    peak = readings.where(F.col("nox") == highest).join(stations.select("site_id", "station_name"), "site_id")
    rush = station_queries.name_means(readings.where(in_that_year & (hour_of("date_time") == hour)), stations)
    sites = stations.where(F.col("station_name") == name).select("site_id").distinct()
    monthly = station_queries.month_means(readings.join(checked_broadcast(sites), "site_id", "left_semi"))
    fine_dust = {"pm2_5": "mean_pm2_5", "vpm2_5": "mean_vpm2_5"}
    month_start = F.make_date("year", "month", F.lit(1)).cast("timestamp")
    found = _long("peak", peak, {"nox": "nox"}, F.col("date_time")) \
        .unionByName(_long("rush_hour", rush, fine_dust)) \
        .unionByName(_long("overall", station_queries.name_means(readings, stations), fine_dust)) \
        .unionByName(_long("monthly", monthly, {"nox": "avg_nox", "no2": "avg_no2", "no": "avg_no"}, month_start, name)) \
        .unionByName(_long("latest", station_queries.latest_values(readings, stations), {"no2": "no2"}))
    units = measures.groupBy(F.lower("measure").alias("measure")).agg(F.min_by("unit", "measure").alias("unit"))
    return found.join(checked_broadcast(units), "measure", "left").select(
        "report", "station_name", "at_time", "measure", "unit", "value")


def reports_from_files(spark: SparkSession, folder: str, **given: str | list[str]) -> DataFrame:
    """Import users' files (see :func:`import_files`) into ``folder``, load the four tables and answer the reports from them."""
    ensure_utc(spark)
    import_files(spark, folder, **given)
    loads.load_relational(spark, folder)
    stored = loads.loaded_tables(spark, folder)
    return station_reports(stored["readings"], stored["stations"], stored["measures"])
