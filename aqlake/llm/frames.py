"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.session import checkpoint_root

# ASCII white space: space and the control characters tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def settle(rows: DataFrame) -> DataFrame:
    """Write rows once to the shared checkpoint folder and continue from there.

    Used where several later steps read the same rows, or where their order or
    partition numbers must not change when a lost executor's work is redone.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def running_totals(rows: DataFrame, order: list[str], values: dict[str, str]) -> DataFrame:
    """Add, for each ``name: column``, the sum of the column over all earlier rows.

    "Earlier" means before the row in the global order of ``order``, whose values
    should tell rows apart. Rows are dealt into ranges of the order; only one total
    per range is combined across ranges, so no task sees more than its own range.
    Null values count as zero. The helper column ``_range`` is added and removed.
    """
    dealt = settle(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = dealt.groupBy("_range").agg(
        *(F.sum(F.coalesce(F.col(column), F.lit(0))).alias(f"_all_{name}") for name, column in values.items()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", *(
        F.coalesce(F.sum(f"_all_{name}").over(before), F.lit(0)).alias(f"_start_{name}") for name in values))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = dealt.withColumns({
        name: F.coalesce(F.sum(F.coalesce(F.col(column), F.lit(0))).over(inside), F.lit(0))
        for name, column in values.items()})
    # One row per range: as many as there are shuffle partitions.
    joined = local.join(F.broadcast(starts), "_range")
    return joined.select(*rows.columns, *(
        (F.col(name) + F.col(f"_start_{name}")).alias(name) for name in values))


def store(rows: DataFrame) -> DataFrame:
    """Like :func:`settle`, but as compressed Parquet: for large intermediate tables.

    The files stay in the checkpoint folder, which is scratch space of the cluster.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/tables/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
