"""Column-level building blocks: pick, drop, rename, cast, key filters,
calendar bucketing and stacking frames by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pick and order columns."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove named columns; names that are absent are ignored."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None,
                   names: list[str] | None = None) -> DataFrame:
    """Rename by mapping, or by position with a full list of new names."""
    if names is not None:
        return df.toDF(*names)
    return df.withColumnsRenamed(mapping or {})


def cast_columns(df: DataFrame, types: dict[str, T.DataType | str]) -> DataFrame:
    """Cast the listed columns; other columns are left as they are."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Remove rows with a null in any key column; nulls elsewhere are kept."""
    return df.dropna(subset=keys)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames matching columns by name, keeping duplicates; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


CALENDAR_UNITS = {"y": "year", "M": "month", "w": "week", "d": "day", "h": "hour", "m": "minute",
                  "s": "second"}
FIXED_SECONDS = {"w": 7 * 86400, "d": 86400, "h": 3600, "m": 60, "s": 1}


def sample_bucket(ts: Column | str, interval: str) -> Column:
    """Start of the bucket holding ts for an interval such as '1M', '6h' or '15m'.

    One calendar unit (1y, 1M, 1w, 1d, 1h) truncates to that unit; other
    multiples are counted from 1970-01-01 UTC, months and years by the calendar.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    count, unit = int(interval[:-1]), interval[-1]
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"unknown interval unit in {interval!r}")
    if count == 1:
        return F.date_trunc(CALENDAR_UNITS[unit], c)
    if unit not in FIXED_SECONDS:
        months = count * (12 if unit == "y" else 1)
        passed = F.year(c) * 12 + F.month(c) - 1 - 1970 * 12
        return F.add_months(F.lit("1970-01-01").cast("date"), (passed - F.pmod(passed, F.lit(months))).cast("int")).cast("timestamp")
    width = count * FIXED_SECONDS[unit]
    secs = F.unix_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(width)))


def sample_by(df: DataFrame, ts: str, interval: str, keys: list[str],
              aggs: list[Column]) -> DataFrame:
    """Aggregate into time buckets per key; empty buckets are absent."""
    return df.groupBy(*keys, sample_bucket(ts, interval).alias("bucket_start")).agg(*aggs)


def latest_on(df: DataFrame, ts: str, keys: list[str], tie: str | None = None) -> DataFrame:
    """The most recent whole row per key (greatest ts, then greatest ``tie``).

    A max over a struct is a partial aggregate: a key with very many rows is
    reduced on the map side instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in keys and c not in (ts, tie)]
    order = [ts] + ([tie] if tie else [])
    picked = df.where(F.col(ts).isNotNull()).groupBy(*keys).agg(
        F.max(F.struct(*order, *others)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in order + others]).select(*df.columns)
