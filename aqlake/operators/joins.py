"""Join helpers: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped whole to every task. A station row is
# well under 200 bytes, so this stays below ~40 MB per executor.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when df has at most max_rows rows. Reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark df for broadcast when it is proven small; otherwise leave it to a shuffle join.

    Beyond the limit Spark plans a sort-merge join, and adaptive execution
    splits skewed keys.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
