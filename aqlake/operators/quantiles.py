"""Exact quantiles with bounded work per task.

``percentile`` keeps a counter per distinct value of a group in one task,
which is fine for measures with a limited resolution but not for columns
such as record ids, where every value is distinct. This operator gives the
same answer (linear interpolation at position q*(n-1), 0-based) without that
limit:

1. values are counted per (group, value), a partial aggregate, so a value
   repeated very often becomes one row;
2. the distinct values are range-partitioned on (group, value); each
   partition holds a contiguous, evenly sized slice of the ordering;
3. a small table of per-partition counts gives each partition's starting
   rank, and a running sum inside the partition gives every value's rank
   span;
4. the ranks that each requested quantile needs are looked up by range and
   interpolated.

The partitioned distinct values are checkpointed so both uses see the same
partition numbering. They are merged with the small tables and never broadcast:
Spark guesses their size from packed files, far below what they take in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.session import checkpoint_root


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str, qs: list[float],
                    partitions: int | None = None) -> DataFrame:
    """One row per group: ``n`` (non-null values) and ``q`` (array of quantiles, in qs order)."""
    spark = df.sparkSession
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("v"))
    distinct = vals.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("c"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = distinct.repartitionByRange(n_parts, *group_cols, "v") \
        .withColumn("pid", F.spark_partition_id()).checkpoint(eager=True)

    per_part = ranged.groupBy(*group_cols, "pid").agg(F.sum("c").alias("pc"))
    # One row per group and partition: small.
    g = Window.partitionBy(*group_cols).orderBy("pid")
    offsets = per_part.select(
        *group_cols, "pid", "pc",
        F.coalesce(F.sum("pc").over(g.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"),
        F.sum("pc").over(Window.partitionBy(*group_cols)).alias("n"))

    # Target ranks per group: for each q, the two neighbouring 1-based ranks,
    # and the partition holding each of them.
    sizes = offsets.select(*group_cols, "n").distinct()
    targets = sizes.select(*group_cols, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"), (F.lit(q) * (F.col("n") - 1)).alias("pos"))
        for i, q in enumerate(qs)])).alias("t")).select(*group_cols, "n", "t.qi", "t.pos")
    ends = targets.select(*group_cols, "qi", "pos", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), (F.floor("pos") + 1).cast("long").alias("r")),
        F.struct(F.lit(1).alias("side"), (F.ceil("pos") + 1).cast("long").alias("r")))).alias("e")) \
        .select(*group_cols, "qi", "pos", "e.side", "e.r")
    located = ends.join(offsets.select(*group_cols, "pid", "off", "pc", "n"), group_cols) \
        .where((F.col("r") > F.col("off")) & (F.col("r") <= F.col("off") + F.col("pc")))

    local = Window.partitionBy("pid", *group_cols).orderBy("v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = ranged.hint("merge").join(offsets.select(*group_cols, "pid", "off"), [*group_cols, "pid"]) \
        .withColumn("hi_rank", F.col("off") + F.sum("c").over(local)) \
        .withColumn("lo_rank", F.col("hi_rank") - F.col("c") + 1) \
        .select(*group_cols, "pid", "v", "lo_rank", "hi_rank")
    hits = located.join(spans.hint("merge"), [*group_cols, "pid"]) \
        .where((F.col("r") >= F.col("lo_rank")) & (F.col("r") <= F.col("hi_rank")))
    per_q = hits.groupBy(*group_cols, "qi", "pos", "n").agg(
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("v_hi"))
    frac = F.col("pos") - F.floor("pos")
    per_q = per_q.select(*group_cols, "n", "qi",
                         (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac).alias("qv"))
    # At most len(qs) entries per group.
    return per_q.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("qi", "qv"))), lambda s: s["qv"]).alias("q"))
