"""Named input tables: one Parquet file (or folder) per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqlake import schemas
from aqlake.session import spread_shuffles
from aqlake.sources.storage import stored_bytes


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives column pruning and filter pushdown.

    Shuffles are spread over more tasks when the table is large.
    """
    path = table_path(data_dir, name)
    rows = spark.read.parquet(path)
    spread_shuffles(spark, stored_bytes(spark, path))
    return rows


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.RAW_READINGS)


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.STATION_LIST)


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.STATION_VERSIONS)


def constituency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.CONSTITUENCY_LIST)


def boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.BOUNDARY_FILES)


def measure_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.MEASURE_LIST)
