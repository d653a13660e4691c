"""Table names, measure names and typed schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen sensor measures, lower-case, in the order of the raw export.
MEASURES = [
    "nox", "no2", "no", "pm10", "o3", "temperature", "nvpm10", "vpm10",
    "nvpm2_5", "pm2_5", "vpm2_5", "co", "rh", "pressure", "so2",
]

# Input tables, one Parquet file each, in the data folder a job is given.
RAW_READINGS = "raw_readings"
STATION_LIST = "station_list"
STATION_VERSIONS = "station_versions"
CONSTITUENCY_LIST = "constituency_list"
BOUNDARY_FILES = "boundary_files"
MEASURE_LIST = "measure_list"

# Study period kept by cleaning: both ends included, UTC.
STUDY_START = "2015-01-01 00:00:00"
STUDY_END = "2023-10-22 00:00:00"

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("object_id2", T.LongType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("object_id", T.DoubleType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("date_time", T.TimestampType()),
    ]
    + [T.StructField(m, T.FloatType()) for m in MEASURES]
)

STATIONS_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("constituency_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

CONSTITUENCIES_SCHEMA = T.StructType([
    T.StructField("constituency_id", T.LongType()),
    T.StructField("constituency_name", T.StringType()),
])

MEASURES_SCHEMA = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit", T.StringType()),
])

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

# Column limits of the relational tables (characters, not bytes).
NAME_LIMIT = 45
DESCRIPTION_LIMIT = 256
