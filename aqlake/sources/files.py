"""File sources and sinks: CSV, Parquet, GeoJSON folders.

CSV columns are bound by name, never by position: the reader loads text
columns and :func:`cast_by_name` applies a target schema, so two exports that
order their columns differently load the same way. Empty fields become null, and
so do blanks and the text ``NaN`` where a number or time is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqlake.functions.naming import file_name_of


def _nullify_text(c: str) -> F.Column:
    v = F.trim(F.col(c))
    return F.when((v == "") | (F.lower(v) == "nan"), None).otherwise(F.col(c))


def cast_by_name(df: DataFrame, schema: T.StructType, case_insensitive: bool = True) -> DataFrame:
    """Select the schema's columns by name and cast each; missing columns are null.

    Whole numbers are read as such; text such as ``203.0`` goes through double.
    """
    lookup = {c.lower() if case_insensitive else c: c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = lookup.get(field.name.lower() if case_insensitive else field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(src)
        if isinstance(df.schema[src].dataType, T.StringType):
            text_wanted = isinstance(field.dataType, T.StringType)
            value = F.nullif(F.col(src), F.lit("")) if text_wanted else _nullify_text(src)
        if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            text = value.cast("string")
            value = F.coalesce(text.try_cast("bigint"), text.try_cast("double").cast("bigint")).cast(field.dataType)
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = value.cast("string").try_cast("double")
            value = F.nanvl(value, F.lit(None).cast("double")).cast(field.dataType)
        elif isinstance(field.dataType, T.TimestampType):
            value = F.try_to_timestamp(value.cast("string"))
        else:
            value = value.cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, by_name: bool = True, multi_line: bool = False) -> DataFrame:
    """Read a headered UTF-8 CSV file or folder.

    With a schema, columns are read as text and cast by name. Without one, all
    columns stay text unless ``infer`` asks Spark to infer types. For files
    this library wrote itself (column order known), ``by_name=False`` lets the
    CSV reader type the columns directly, which is faster. Values with line breaks need
    ``multi_line``, which reads each file in one task.
    """
    reader = spark.read.option("header", True).option("encoding", "UTF-8") \
        .option("multiLine", multi_line).option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", infer).csv(path)
    if not by_name:
        return reader.schema(schema).csv(path)
    return cast_by_name(reader.csv(path), schema)


def csv_scan_headerless(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read a CSV with no header, naming columns by position from the schema."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).option("header", False).option("escape", '"') \
        .option("multiLine", multi_line).csv(path)
    return cast_by_name(raw, schema)


def csv_sink(df: DataFrame, path: str, header: bool = True) -> str:
    """Replace a CSV folder with the frame's rows and no index; blanks in texts are kept."""
    df.write.mode("overwrite").option("header", header).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace a Parquet folder with the frame's rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_text_files(spark: SparkSession, path: str, glob: str = "*.geojson") -> DataFrame:
    """Read every matching file whole, as (file_name, content).

    This is the shape of the boundary table, so a folder of GeoJSON files and a
    stored table of their texts go through the same parser.
    """
    df = spark.read.option("wholetext", True).option("pathGlobFilter", glob).text(path)
    return df.select(
        file_name_of(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("content"),
    )
