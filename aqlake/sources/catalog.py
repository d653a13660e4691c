"""Catalog tables: create the schema, reload, replace and read back tables.

Tables are external Parquet tables with an explicit location, so their data
outlives the session's catalog and a later session can declare them again
over the same folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqlake.sources import files
from aqlake.sources.storage import signature


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def current_slot(spark: SparkSession, root: str, last_table: str) -> str | None:
    """The slot (``a`` or ``b`` under root) of the last finished load; None before the first.

    A load has finished when the table that it writes last is complete.
    """
    marks = {slot: signature(spark, [f"{root}/{slot}/{last_table}/_SUCCESS"])[0][2] for slot in "ab"}
    done = [slot for slot in "ab" if marks[slot] is not None]
    return f"{root}/{max(done, key=marks.get)}" if done else None


def spare_slot(spark: SparkSession, root: str, last_table: str) -> str:
    """The slot that the next load may write to."""
    return f"{root}/b" if current_slot(spark, root, last_table) == f"{root}/a" else f"{root}/a"


def create_schema(spark: SparkSession, database: str, root: str, tables: dict[str, T.StructType],
                  replace: bool = False) -> None:
    """Create the database and its typed tables under ``root`` (if absent).

    Tables show the last finished load found under ``root`` and are empty if there is
    none. With ``replace`` the database and its tables are dropped first and start empty.
    """
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS {_quote(database)} CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    loaded = None if replace else current_slot(spark, root, list(tables)[-1])
    folder = loaded or f"{root}/new-{uuid.uuid4().hex}"
    for name, schema in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(database + '.' + name)} ({ddl(schema)}) "
                  f"USING parquet LOCATION '{folder}/{name}'")


def swap_location(spark: SparkSession, table: str, path: str) -> None:
    """Point a table at a fully written folder, keeping its definition.

    The switch is one catalog update, so readers see either the old or the
    new contents, never a partial write.
    """
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def reload_table(df: DataFrame, table: str) -> None:
    """Replace a table's rows, keeping its definition; columns are matched by name."""
    target = df.sparkSession.table(_quote(table)).schema
    df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]) \
        .write.insertInto(_quote(table), overwrite=True)


def reload_table_from_csv(spark: SparkSession, table: str, path: str, has_header: bool = False,
                          column_names: list[str] | None = None) -> DataFrame:
    """Truncate a table and load a CSV into it.

    Columns come from ``column_names`` when given, else from the header, else
    in table order. Values are cast to the table's types by name; empty
    fields load as null (never zero).
    """
    target = spark.table(_quote(table)).schema
    if has_header:
        loaded = files.csv_scan(spark, path)
        if column_names:
            loaded = loaded.toDF(*column_names)
    else:
        names = column_names or [f.name for f in target.fields]
        loaded = files.csv_scan_headerless(
            spark, path, T.StructType([T.StructField(n, T.StringType()) for n in names]))
    typed = files.cast_by_name(loaded, target)
    reload_table(typed, table)
    return spark.table(_quote(table))


def replace_table_as_select(df: DataFrame, table: str, path: str) -> None:
    """Drop the table if present and recreate it from the frame; the schema may change."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    df.write.mode("overwrite").option("path", path).saveAsTable(_quote(table))


def time_ordered(df: DataFrame, ts: str, tie: str | None = None, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on time, so files are stored in time order.

    Without a number of ``partitions``, there are as many as the frame's size needs.
    """
    keys = [ts] + ([tie] if tie else [])
    return df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)


def timeseries_table(df: DataFrame, table: str, path: str, ts: str, tie: str | None = None,
                     partitions: int | None = None) -> None:
    """Replace a table with the frame stored in time order."""
    replace_table_as_select(time_ordered(df, ts, tie, partitions), table, path)


def table_scan(spark: SparkSession, table: str, limit: int = -1) -> DataFrame:
    """Read back a stored table; ``limit=-1`` means every row."""
    df = spark.table(_quote(table))
    return df if limit < 0 else df.limit(limit)
