"""Corpus jobs over a data folder: each reads a whole table and returns one row per document, page or hit."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.llm.alignment import align_tokens, link_strength
from aqlake.llm.exact_copies import exact_copies
from aqlake.llm.fingerprints import near_copies
from aqlake.llm.frames import store
from aqlake.llm.languages import detect_languages, held_out, train_languages
from aqlake.llm.mixture import mix_sources
from aqlake.llm.neighbours import nearest_neighbours
from aqlake.llm.page_text import extract_pages
from aqlake.llm.repeats import remove_repeats
from aqlake.llm.segments import sample_segmentations
from aqlake.llm.shards import balanced_shards
from aqlake.llm.token_totals import follow_documents
from aqlake.llm.top_products import top_products
from aqlake.session import job_folder
from aqlake.sources.storage import signature
from aqlake.sources.tables import read_table, table_path


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside, and the one that stays."""
    return exact_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by fingerprints at most three bits apart."""
    found = near_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty contiguous shards of near-equal size."""
    return balanced_shards(read_table(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled part of the same table."""
    docs = read_table(spark, data_dir, "documents")
    found = detect_languages(docs, train_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two sampled subword segmentations of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return sample_segmentations(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    # The page's address travels with its id through the extraction.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    found = extract_pages(keyed, id_col="page")
    return found.select("page_id.page_id", "page_id.url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def corpus_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents, kept in a store that later runs bring up to date."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    state = signature(spark, [table_path(data_dir, "documents")])
    return follow_documents(read_table(spark, data_dir, "documents"), job_folder(spark, data_dir, "token_totals"), ranks,
                            "byte_bpe_50k", hashlib.sha256(repr(state).encode()).hexdigest()[:16])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, components in whole 256ths."""
    vectors = read_table(spark, data_dir, "embeddings")
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite).select("vec_id", F.transform(vector, lambda x: F.floor(x * 256)).alias("parts"))
    sparse = rows.select(
        "vec_id", F.filter(F.transform("parts", lambda x, i: F.when(x != 0, i)), lambda i: i.isNotNull()).alias("terms"),
        F.filter("parts", lambda x: x != 0).alias("weights"))
    return top_products(sparse, F.col("vec_id") % 50 == 0, id_col="vec_id").withColumnRenamed("id", "vec_id")


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how usual those overlaps are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = store(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return link_strength(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
