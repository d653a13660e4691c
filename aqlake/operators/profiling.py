"""Column profiles and constraint checks.

Profiles are computed in long form, one row per (column, value), grouped by
column name, so each column's statistics are one grouped aggregate and
different columns land in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqlake.operators.quantiles import exact_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def present_value(c: str, dtype: T.DataType) -> F.Column:
    """The column's value, with NaN read as missing for floating types."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    return F.col(c).cast("double")


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every row and listed column, missing values kept as null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present_value(c, types[c]).alias("value"))
        for c in columns]))
    return df.select(pairs.alias("p")).select("p.*")


def profile_numeric(df: DataFrame, columns: list[str] | None = None, exact: bool = True,
                    accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample stddev, min, interpolated quartiles and max per numeric column.

    NaN counts as missing. All statistics are null for a column with no values.
    Moments come from one pass over the table with one aggregate per column
    (no widening of the rows). Exact quartiles use the partitioned operator of
    :mod:`aqlake.operators.quantiles`, since record ids have one distinct value
    per row; with ``exact=False`` they come from the bounded-memory sketch
    (rank error at most count/accuracy), enough for a quick look.
    """
    cols = columns or numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(c, types[c])
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"),
            *([] if exact else [F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q")]),
        ).alias(f"c{i}"))
    wide = df.agg(*aggs)
    stats = wide.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(cols))])).alias("s")) \
        .select("s.*")
    if exact:
        long = long_values(df, cols).where(F.col("value").isNotNull())
        quartiles = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]).drop("n")
        stats = stats.join(quartiles, "column_name", "left")
    return stats.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "max",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, stored type, present-value count and row count of every column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            present = F.count(present_value(f.name, f.dataType))
        else:
            present = F.count(F.col(f.name))
        aggs.append(present.alias(f"_p{len(aggs)}"))
    counts = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_p{i + 1}").alias("present"))
        for i, f in enumerate(fields)]))
    return counts.select(entries.alias("e"), F.col("_rows").alias("rows")).select(
        "e.position", "e.column_name", "e.data_type", "e.present", "rows")


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Number of rows whose non-null key value occurs more than once (one-row frame)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("v"))


def constraint_counts(table_name: str, df: DataFrame, key: str, not_null: list[str],
                      max_lengths: dict[str, int]) -> DataFrame:
    """Violation counts for one table: duplicate_key, not_null and max_length rows."""
    single = [F.lit(table_name).alias("table_name")]
    checks = []
    for c in not_null:
        checks.append(F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                               F.count(F.when(F.col(c).isNull(), 1)).cast("long").alias("violations")))
    for c, limit in max_lengths.items():
        checks.append(F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column_name"),
                               F.count(F.when(F.char_length(F.col(c)) > limit, 1)).cast("long")
                               .alias("violations")))
    per_row = df.agg(F.array(*checks).alias("rs")).select(F.explode("rs").alias("r"))
    rows = per_row.select(*single, "r.rule", "r.column_name", "r.violations")
    dup = duplicate_key_rows(df, key).select(
        *single, F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name"),
        F.col("v").alias("violations"))
    return dup.unionByName(rows)


def quick_profile(df: DataFrame) -> DataFrame:
    """One pass, one row per column: position, stored type, present values,
    rows, and for numeric columns mean, sample stddev, min and max."""
    fields = df.schema.fields
    entries = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, _NUMERIC)
        v = present_value(f.name, f.dataType) if numeric else F.col(f.name)
        none = F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(v).alias("present"),
            (F.avg(v) if numeric else none).alias("mean"),
            (F.stddev_samp(v) if numeric else none).alias("stddev"),
            (F.min(v) if numeric else none).alias("min"),
            (F.max(v) if numeric else none).alias("max"),
        ))
    wide = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*entries).alias("cols"))
    return wide.select(F.explode("cols").alias("c"), "rows").select(
        "c.position", "c.column_name", "c.data_type", "c.present", "rows",
        "c.mean", "c.stddev", "c.min", "c.max")
