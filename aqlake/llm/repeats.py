"""Remove long passages that occur more than once, with a logarithmic family of suffix indexes.

A batch of documents gets an index of its anchored suffixes (see
:mod:`aqlake.llm.suffixes`) by hash, with equal ones as one entry. The family's levels are
each twice as large as the next. A new batch adds a small one, and as long as two have the
same size they merge, so that an entry is rewritten once for each doubling of the corpus
and not once for each batch. Grouping the levels together shows which suffixes begin alike.

An entry covers all strings of LENGTH bytes around one anchor. If a whole entry occurs
twice, so do all its strings. Entries that only begin alike, at the edges of a shared
passage or around an edit, are compared by ever smaller ranges of their strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.llm.frames import settle, store
from aqlake.llm.suffixes import LENGTH, Hashes, anchors, neighbourhoods

WIDTHS = (32, 4, 1)  # strings in the ranges that passages are compared by, one after another


def _packed(texts: DataFrame) -> DataFrame:
    """Texts compressed for the joins: ``key, packed``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([press.compress(t.as_py()) for t in batch.column(batch.num_columns - 1)], pa.binary())],
                                             names)

    names = [*texts.columns[:-1], "packed"]
    return texts.mapInArrow(pack, texts.drop("text").schema.add("packed", "binary"))


def _entries(texts: DataFrame) -> DataFrame:
    """Every anchored suffix: ``key, core, whole, place``; place holds the first string's start, the anchor's and the last's offset."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                columns: list[list[np.ndarray]] = [[], [], [], []]
                for key, text in zip(batch.column(0)[i:i + 1000].to_pylist(), batch.column(1)[i:i + 1000]):
                    hashes = Hashes(np.frombuffer(text.as_py(), np.uint8))
                    found = anchors(hashes)
                    core, whole = neighbourhoods(hashes, found)
                    place = found.first * 65536 + (found.place - found.first) * 256 + found.last - found.first
                    for column, values in zip(columns, (np.full(len(core), key, np.int64), core.view(np.int64), whole.view(np.int64), place)):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["key", "core", "whole", "place"])

    return texts.mapInArrow(index, "key long, core long, whole long, place long")


def _combined(entries: DataFrame) -> DataFrame:
    return entries.groupBy("core", "whole").agg(F.sum("rows").alias("rows"), F.min("first").alias("first"))


@dataclass
class SuffixIndex:
    """A family of suffix arrays; ``levels`` holds (batches, array), largest first."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, entries: DataFrame) -> None:
        """Add one batch and merge equal-sized arrays."""
        array = _combined(entries.select("core", "whole", F.lit(1).cast("long").alias("rows"), F.col("key").alias("first")))
        size = 1
        while self.levels and self.levels[-1][0] == size:
            array = _combined(self.levels.pop()[1].unionByName(array))
            size *= 2
        self.levels.append((size, store(array)))

    def alike(self) -> DataFrame:
        """Entries that begin like another: ``core, whole, rows, first, kinds`` (different entries that begin so)."""
        arrays = [array for _, array in self.levels]
        scanned = arrays[0] if len(arrays) == 1 else _combined(_union(arrays))
        kinds = scanned.groupBy("core").agg(F.count("*").alias("kinds"), F.sum("rows").alias("all")).where(F.col("all") > 1)
        return scanned.join(kinds.drop("all"), "core")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text around each place asked about."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for key, packed, asked in zip(*(batch.column(i).to_pylist() for i in range(3))):
            text = unpack.decompress(packed)
            for place in asked:
                first, anchor, last = place >> 16, (place >> 8) & 255, place & 255
                rows.append((key, first, anchor, text[first:first + last + LENGTH]))
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(zip(*rows) if rows else [()] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                         ["key", "first", "anchor", "text"])


def _digest(name: str, text: Column) -> list[Column]:
    """Two 64-bit hashes of a text: together they tell texts apart."""
    return [F.xxhash64(text).alias(f"{name}_a"), F.xxhash64(F.lit(1), text).alias(f"{name}_b")]


def _compare(passages: DataFrame) -> DataFrame:
    """Where the strings of each passage begin and end that another place has too: ``key, start, stop``.

    A passage is a range of strings. Its range is cut into smaller ones at fixed distances
    from the anchor. If the text of a whole range occurs twice, all its strings do. If the
    bytes that all its strings have in common occur in no other text, none does. Only what
    is still open is cut again, one for each different text, down to single strings.
    Everything is counted over the cluster, however many passages share a string.
    """
    passages = store(passages.select("key", "first", "anchor", "text", *_digest("text", F.col("text"))))
    kinds = store(passages.groupBy("text_a", "text_b").agg(F.count("*").alias("rows"), F.min("anchor").alias("anchor"), F.min("text").alias("text"))
                  .withColumn("id", F.monotonically_increasing_id()))
    texts = kinds.select("id", "anchor", "text")
    ranges = kinds.select("id", "rows", F.lit(0).alias("low"), (F.octet_length("text") - LENGTH).alias("high"))
    found = []
    for width in WIDTHS:
        number = lambda place: F.floor((F.col(place) - F.col("anchor")) / width).cast("int")
        pieces = ranges.join(texts, "id").withColumn("number", F.explode(F.sequence(number("low"), number("high")))).withColumn("begin", F.col("number") * width + F.col("anchor")) \
            .withColumn("low", F.greatest("low", "begin")).withColumn("high", F.least("high", F.col("begin") + width - 1))
        pieces = store(pieces.select(
            "id", "rows", "low", "high", *_digest("whole", F.substring("text", F.col("low") + 1, F.col("high") - F.col("low") + LENGTH)),
            *_digest("shared", F.substring("text", F.col("begin") + width, F.lit(LENGTH - width + 1)))))
        wholes = pieces.groupBy("whole_a", "whole_b", "shared_a", "shared_b").agg(F.sum("rows").alias("rows"), F.min(F.struct("id", "low", "high")).alias("one"))
        found.append(pieces.select("id", "low", "high", "whole_a", "whole_b").join(wholes.where("rows > 1").select("whole_a", "whole_b"), ["whole_a", "whole_b"]).select("id", "low", "high"))
        if width > 1:
            alike = wholes.groupBy("shared_a", "shared_b").agg(F.count("*").alias("kinds")).where("kinds > 1").drop("kinds")
            ranges = store(wholes.join(alike, ["shared_a", "shared_b"]).select("one.id", "rows", "one.low", "one.high"))
    spans = _union(found).groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return passages.select("key", "first", "text_a", "text_b").join(kinds.select("id", "text_a", "text_b").join(spans, "id"), ["text_a", "text_b"]) \
        .select("key", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + LENGTH).alias("stop"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for packed, places, spans in zip(*(batch.column(i).to_pylist() for i in range(1, 4))):
            text = unpack.decompress(packed)
            edges = np.zeros(len(text) + 1, np.int64)
            ranges = [(p >> 16, (p >> 16) + (p & 255) + LENGTH) for p in places or ()] + [(s["start"], s["stop"]) for s in spans or ()]
            if ranges:
                start, stop = np.array(ranges).T
                np.add.at(edges, start, 1)
                np.add.at(edges, stop, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), kept))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, batches: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each byte covered by a string of 200 bytes that also starts anywhere else.

    One row per document: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs)
    and ``kept``, the remaining bytes. All occurrences go, in the same document as well;
    matches are judged on the input and never cross documents. Removal goes by bytes and
    may leave part of a character. Null texts are empty, shorter ones than 200 bytes are
    kept. Rows that repeat an id and text are copies of each other; ids must not stand for
    different texts, except null ids, which are told apart by their text.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.col(id_col).cast("long") if docs.schema[id_col].dataType.typeName() in ("long", "integer", "short", "byte") else F.xxhash64(id_col)
    texts = docs.select(F.coalesce(F.when(F.col(id_col).isNotNull(), key), F.xxhash64(text)).alias("key"), F.col(id_col).alias("doc_id"), text.alias("text"))

    index = SuffixIndex()
    for batch in range(batches):
        index.add(_entries(texts.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == batch).select("key", "text")))
    alike = index.alike().select("core", "whole", "rows", "first", "kinds")

    # A single entry, or the first of several equal ones, is compared with those that only begin alike.
    asks = (F.col("kinds") > 1) & ((F.col("rows") == 1) | (F.col("key") == F.col("first")))
    matched = _entries(texts.select("key", "text")).join(alike, ["core", "whole"]).groupBy("key").agg(
        F.collect_list(F.when(F.col("rows") > 1, F.col("place"))).alias("places"),
        F.collect_list(F.when(asks, F.col("place"))).alias("asked"))
    matched = store(matched)

    packed = _packed(texts.select("key", "text"))
    passages = packed.join(matched.where(F.size("asked") > 0).select("key", "asked"), "key").select("key", "packed", "asked") \
        .mapInArrow(_passages, "key long, first long, anchor int, text binary")
    spans = _compare(passages)
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    marks = store(matched.select("key", "places").join(spans, "key", "left"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return _packed(texts).join(marks, "key", "left").select("doc_id", "packed", "places", "spans") \
        .mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
