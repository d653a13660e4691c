"""Token totals that are kept up to date by signed changes.

A store holds, for each committed batch, a ledger of document counts and the signed
changes of the totals that follow from them: an insert adds a document's tokens, a delete
takes them away, and a revised count or a moved document does both. Totals by source,
language and tokenizer version are sums over the changes, so a batch costs in proportion
to what it changes.

A batch counts once its changes are complete, which Spark marks as the last step of
writing them. A batch that failed half-way is written again under the same name; one that
has been committed is not applied twice. One writer at a time may commit to a store.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.sources.storage import folder_names, path_exists

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEDGER = "doc_id string, source string, lang string, tokenizer string, tokens long, content long"


@lru_cache(maxsize=2)
def tokenizer(rank_file: str) -> tiktoken.Encoding:
    """One per worker process and file of ranks."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``tokens``, the number of tokens of the whole text; null counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(rank_file).encode_ordinary
        for batch in batches:
            tokens = [len(encode(t.as_py() or "")) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.int64())], names)

    others = [c for c in docs.columns if c != text_col]
    names = [*others, "tokens"]
    schema = docs.select(*others).schema.add("tokens", "long")
    return docs.select(*others, text_col).mapInArrow(count, schema)


def _committed(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """Number and name of each committed batch, in order."""
    found = [re.fullmatch(r"(\d+)-(.+)", name) for name in folder_names(spark, f"{store}/changes")]
    return sorted((int(m[1]), m[2]) for m in found if m and path_exists(spark, f"{store}/changes/{m[0]}/_SUCCESS"))


def _ledger(spark: SparkSession, store: str, version: str) -> DataFrame:
    """The last entry of every document for one tokenizer version; deleted ones have no tokens."""
    batches = _committed(spark, store)
    if not batches:
        return spark.createDataFrame([], LEDGER)
    entries = None
    for number, name in batches:
        rows = spark.read.schema(LEDGER).parquet(f"{store}/ledger/{number:08d}-{name}").withColumn("number", F.lit(number))
        entries = rows if entries is None else entries.unionByName(rows)
    last = entries.where(F.col("tokenizer") == version).groupBy("doc_id").agg(
        F.max_by(F.struct("source", "lang", "tokens", "content"), "number").alias("entry"))
    return last.select("doc_id", "entry.*").where("tokens is not null")


def commit_batch(spark: SparkSession, store: str, batch: str, counts: DataFrame, version: str) -> bool:
    """Apply a batch of document counts; False if a batch of that name is committed already.

    ``counts`` has ``doc_id, source, lang, tokens`` and optionally ``content`` (a checksum of
    the text), one row per document. Null ``tokens`` delete the document. Unknown documents
    are inserts, known ones revisions. Rows that repeat an id count once, the one with most
    tokens. Deletes of unknown documents change nothing. Null sources and languages are
    totals of their own.
    """
    batches = _committed(spark, store)
    if batch in {name for _, name in batches}:
        return False
    place = f"{batches[-1][0] + 1 if batches else 1:08d}-{batch}"
    content = F.col("content") if "content" in counts.columns else F.lit(None).cast("long").alias("content")
    new = counts.select(F.col("doc_id").cast("string").alias("doc_id"), F.struct(
        F.col("tokens").cast("long").alias("tokens"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), content).alias("entry"))
    new.groupBy("doc_id").agg(F.max("entry").alias("entry")).select("doc_id", "entry.source", "entry.lang", F.lit(version).alias("tokenizer"), "entry.tokens", "entry.content") \
        .write.mode("overwrite").parquet(f"{store}/ledger/{place}")
    written = spark.read.schema(LEDGER).parquet(f"{store}/ledger/{place}")
    old = _ledger(spark, store, version)
    gone = old.join(written.select(F.col("doc_id").alias("new_id")), F.col("doc_id").eqNullSafe(F.col("new_id")), "left_semi")
    signed = written.where("tokens is not null").select("source", "lang", "tokens", F.lit(1).alias("documents")).unionByName(
        gone.select("source", "lang", (-F.col("tokens")).alias("tokens"), F.lit(-1).alias("documents")))
    signed.groupBy("source", "lang").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
        .withColumn("tokenizer", F.lit(version)).write.mode("overwrite").parquet(f"{store}/changes/{place}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches."""
    schema = "source string, lang string, documents long, tokens long, tokenizer string"
    paths = [f"{store}/changes/{number:08d}-{name}" for number, name in _committed(spark, store)]
    changes = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return changes.groupBy("source", "lang", "tokenizer").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def follow_documents(docs: DataFrame, store: str, rank_file: str, version: str, batch: str) -> DataFrame:
    """Bring a store in line with a documents table (``doc_id, source, lang, text``) and return its totals.

    ``batch`` names the table's state. Nothing is done if the last batch left the store in
    that state; a state that comes back after others is applied again. Only texts that are
    new or have changed since the last batch are tokenized; documents that have gone are deleted.
    """
    spark = docs.sparkSession
    last, name = (_committed(spark, store) or [(0, "")])[-1]
    if name != f"{last}.{batch}":
        now = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "source", "lang", F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"), "text")
        before = _ledger(spark, store, version).select(F.col("doc_id").alias("old_id"), F.col("content").alias("old"), F.col("source").alias("old_source"),
                                                      F.col("lang").alias("old_lang"), F.col("tokens").alias("old_tokens"))
        if not _committed(spark, store):
            counts = count_tokens(now, rank_file)
        else:
            both = now.join(before, F.col("doc_id").eqNullSafe(F.col("old_id")), "left")
            same = F.col("content").eqNullSafe(F.col("old"))
            moved = both.where(same & ~(F.col("source").eqNullSafe(F.col("old_source")) & F.col("lang").eqNullSafe(F.col("old_lang"))))
            counts = count_tokens(both.where(~same).select(*now.columns), rank_file) \
                .unionByName(moved.select("doc_id", "source", "lang", "content", F.col("old_tokens").alias("tokens"))) \
                .unionByName(before.join(now.select("doc_id"), F.col("doc_id").eqNullSafe(F.col("old_id")), "left_anti").select(
                    F.col("old_id").alias("doc_id"), F.col("old_source").alias("source"), F.col("old_lang").alias("lang"), F.lit(None).cast("long").alias("content"), F.lit(None).cast("long").alias("tokens")))
        commit_batch(spark, store, f"{last + 1}.{batch}", counts, version)
    return token_totals(spark, store)
