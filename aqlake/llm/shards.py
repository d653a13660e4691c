"""Contiguous shards of near-equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.frames import running_totals, settle

ROW_OVERHEAD = 16


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` contiguous id ranges of near-equal byte size.

    Returns one row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    a fixed overhead per row), ``text_crc32``, ``shard`` (from 0) and ``slot`` (the
    place in the shard, without gaps, from 0). The documents' bytes are summed in id
    order, and a document goes to the shard that its middle byte falls in, so a shard
    misses its share by at most half a document at either end. Null texts have no
    bytes and the checksum of the empty text. Documents that repeat an id and are
    otherwise equal are interchangeable. Null ids come first. A table with fewer
    documents than shards leaves shards empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit(1).cast("long").alias("one"))
    placed = settle(running_totals(sizes, ["doc_id", "text_crc32", "size"], {"bytes_before": "size", "rows_before": "one"}))
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("bytes_before") + F.expr("size div 2")
    # Decimal arithmetic: bytes times shards can pass the range of a long.
    shard = F.floor(middle.cast("decimal(38,0)") * shards / F.lit(total).cast("decimal(20,0)")).cast("int")
    cut = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    # One row per shard.
    starts = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return cut.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot"))
