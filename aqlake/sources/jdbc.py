"""Relational databases over JDBC.

Writes go through Spark's JDBC source: every partition inserts its rows in
batches (``batchsize``, 5,000 by default), in parallel across tasks. A reload
truncates the table and keeps its definition instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH = 5000


def jdbc_batch_insert(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = INSERT_BATCH, columns: list[str] | None = None) -> None:
    """Append rows to a table in batches; ``columns`` picks and orders the columns sent."""
    out = df.select(*columns) if columns else df
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def jdbc_reload(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = INSERT_BATCH) -> None:
    """Replace a table's rows, keeping its definition (truncate, then insert)."""
    df.write.mode("overwrite").option("truncate", True).option("batchsize", batch_size) \
        .jdbc(url, table, properties=properties or {})


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              limit: int = -1, partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a table; ``limit=-1`` means every row. A partition column splits the read."""
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                             upperBound=upper, numPartitions=partitions, properties=properties or {})
    else:
        df = spark.read.jdbc(url, table, properties=properties or {})
    return df if limit < 0 else df.limit(limit)
