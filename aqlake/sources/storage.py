"""Table folders that change by whole, committed versions, on any Hadoop-compatible file system.

A folder holds ``v=000001``, ``v=000002``, ... sub-folders, each a complete Parquet
data set. A version counts as committed once Spark has written its ``_SUCCESS`` marker,
which happens only after every task has committed. Readers pass over versions without
it, so a write that fails part way leaves the table exactly as before.

Large tables keep only changes in a version: :func:`merge_changes` adds the rows that it is
given, and :func:`merged_rows` reads the newest row of each key. Now and then the
merged table is written out as ``whole=N``, and readers start from there. Nothing reads
the versions up to N any more, so the storage's own retention rules may remove them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqlake.operators.columns import latest_on

_VERSION = re.compile(r"^(v|whole)=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path; none if it doesn't exist."""
    fs, p, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, str, bool]]:
    """Number, kind and whether it is committed, for each version in a folder."""
    out = []
    for name in folder_names(spark, folder):
        m = _VERSION.match(name)
        if m:
            out.append((int(m[2]), m[1], path_exists(spark, f"{folder}/{name}/_SUCCESS")))
    return sorted(out)


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Path for the next version, above every existing one (committed or not)."""
    return f"{folder}/v={max((n for n, *_ in _versions(spark, folder)), default=0) + 1:06d}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the versions that count, oldest first."""
    return [n for n, _, done in _versions(spark, table) if done]


def _current_versions(spark: SparkSession, table: str, among: list[int] | None = None) -> list[tuple[int, str]]:
    """Number and path of the last whole version and of the changes since."""
    committed = [(n, kind) for n, kind, done in _versions(spark, table) if done and (among is None or n in among)]
    start = max((n for n, kind in committed if kind == "whole"), default=0)
    return [(n, f"{table}/{kind}={n:06d}") for n, kind in committed if n > start or (n == start and kind == "whole")]


def merged_rows(spark: SparkSession, table: str, schema: T.StructType | str, keys: list[str], among: list[int] | None = None) -> DataFrame:
    """The table's rows: of each key, the one merged last. A new table has none.

    With ``among``, only versions of these numbers count, such as those that another table
    written together with this one has committed.
    """
    paths = [path for _, path in _current_versions(spark, table, among)]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    if len(paths) == 1:
        return rows
    version = F.regexp_extract("_metadata.file_path", r"=(\d+)/[^/]*$", 1).cast("long")
    return latest_on(rows.withColumn("_version", version), "_version", keys).drop("_version")


def merge_changes(spark: SparkSession, table: str, rows: DataFrame, keys: list[str], whole_after: int = 50) -> None:
    """Merge rows into a table; each replaces the stored row with the same keys.

    ``rows`` has each key once. They are written once, as they are partitioned, and count
    from the moment that the write commits; merging the same rows again changes nothing.
    After ``whole_after`` changes the merged table is written out, so that reads stay
    short. One job at a time may merge into a table.
    """
    rows.write.parquet(next_version_path(spark, table))
    current = _current_versions(spark, table)
    if len(current) > whole_after:
        merged_rows(spark, table, rows.schema, keys).write.parquet(f"{table}/whole={current[-1][0]:06d}")


def replace_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Put rows in place of all that a table holds; readers see the old ones until the write commits."""
    rows.write.parquet(next_version_path(spark, table).replace("/v=", "/whole="))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def signature(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, size, modification time) of every file under the paths; changes when data changes."""
    out = []
    for path in paths:
        fs, p, _ = _fs(spark, path)
        if not fs.exists(p):
            out.append((path, None, None))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out, key=str))
