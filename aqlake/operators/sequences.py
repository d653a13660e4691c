"""Order-dependent operators that stay distributed when one key is very hot.

A window partitioned only by site sends all of a site's readings to one task,
and one site may hold a large share of all readings. The operators here split
each site's series into time buckets (days by default), work inside each
(site, bucket) partition, and stitch the buckets together through a small
per-bucket summary table:

* :func:`with_previous` - the previous row of the series (lag) for every row;
* :func:`trailing_range_stats` - count and mean over a trailing time range,
  from running totals that each second enters and leaves;
* :func:`running_max_before` - the greatest value among rows earlier in a
  global order, via per-range maxima and a prefix over ranges.

Series already reduced to one row per site and clock hour are bounded by the
length of the study period and can use ordinary site windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day_bucket(ts: Column) -> Column:
    return F.to_date(ts)


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each order and carry column: the value of the row
    just before each row within ``keys``, in ``order``; null for the first row.
    """
    fields = order + [c for c in carry if c not in order]
    row = F.struct(*[F.col(c) for c in fields])
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = staged.withColumn("_prev", F.lag(row).over(local)) \
        .withColumn("_next", F.lead(F.lit(1)).over(local))
    # The last row of each bucket comes from the same window (no next row),
    # so it needs no second shuffle of the rows.
    lasts = staged.where(F.col("_next").isNull()).select(*keys, "_bucket", row.alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry_in = lasts.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carry_in"))
    joined = staged.join(carry_in, keys + ["_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry_in"))
    out = joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in fields])
    return out


def trailing_range_stats(df: DataFrame, keys: list[str], ts: str, value: str,
                         seconds: int, lower_open: bool = True) -> DataFrame:
    """Count and mean of ``value`` over rows of the same keys with time in
    (t - seconds, t] (or [t - seconds, t] when ``lower_open`` is false).

    Values are added up per second first. Each second then enters a running total
    at its time and leaves it again once the window has passed, so the work grows
    with the rows and not with the window. Running totals are kept within days and
    joined by each day's start. Sums are decimal: what enters leaves exactly.
    """
    rows = df.withColumn("_t", F.unix_seconds(F.col(ts)))
    number = F.col(value).cast("double").cast("decimal(38,10)")
    per_second = rows.groupBy(*keys, "_t").agg(F.sum(number).alias("_s"), F.count(value).alias("_c"))
    per_second = per_second.withColumn("_s", F.coalesce("_s", F.lit(0).cast("decimal(38,10)")))
    leaves = per_second.select(*keys, (F.col("_t") + seconds + (0 if lower_open else 1)).alias("_t"), (-F.col("_s")).alias("_s"), (-F.col("_c")).alias("_c"))
    moves = per_second.unionByName(leaves).groupBy(*keys, "_t").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c")) \
        .withColumn("_day", F.expr("_t div 86400"))
    inside = Window.partitionBy(*keys, "_day").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = moves.groupBy(*keys, "_day").agg(F.sum("_s").alias("_ds"), F.sum("_c").alias("_dc"))
    starts = days.select(*keys, "_day", F.sum("_ds").over(before).alias("_s0"), F.sum("_dc").over(before).alias("_c0"))
    totals = moves.select(*keys, "_t", "_day", F.sum("_s").over(inside).alias("_s"), F.sum("_c").over(inside).alias("_c")) \
        .join(starts, [*keys, "_day"]).select(
            *keys, "_t", (F.col("_s") + F.coalesce("_s0", F.lit(0).cast("decimal(38,10)"))).cast("double").alias("_sum"),
            (F.col("_c") + F.coalesce("_c0", F.lit(0))).alias("_n"))
    return rows.join(totals, [*keys, "_t"]).select(
        *df.columns, "_n", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("_mean"))


def running_max_before(df: DataFrame, order_col: str, value: str, span: int) -> DataFrame:
    """Add ``max_before``: the greatest ``value`` among rows with smaller ``order_col``.

    Rows are grouped into ranges of ``span`` consecutive order values. Within
    a range a window gives the running maximum; a small table of per-range
    maxima gives what all earlier ranges saw.
    """
    staged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(span)).cast("long"))
    local = Window.partitionBy("_range").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local_max", F.max(value).over(local))
    per_range = staged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    # One row per range: small enough for a single ordered window.
    prefix = per_range.select(
        "_range",
        F.max("_range_max").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    joined = staged.join(prefix, "_range", "left")
    best = F.greatest(F.col("_local_max"), F.col("_before"))
    return joined.select(*df.columns, best.alias("max_before"))
