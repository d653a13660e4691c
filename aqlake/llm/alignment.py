"""Align the tokens that two tokenizers make of the same texts.

Both cut a text into pieces of bytes, so each token has an end. Mostly the two agree for
long stretches: token after token ends at the same byte, at a constant distance between
the positions in the two lists. Such a stretch is skipped in steps that double as long as
the ends are equal and then halve. Where they differ, the tokens are followed one by one
until both end together again, which gives the new distance.

How strongly two tokens belong together is the number of documents in which they overlap.
These counts come from all documents, and meet the documents again in blocks: a block asks
once for each pair of tokens that any of its documents has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.segments import SPACE, stretches
from aqlake.llm.token_totals import tokenizer

TEXTS_AT_ONCE = 256
LINKS = "array<struct<a: int, b: int, times: int>>"


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two lists, as positions in each, and whether both end there.

    Ends are int64, rise strictly and finish with the same value. Overlaps come in order.
    """
    width = ends_a.itemsize
    bytes_a, bytes_b = ends_a.tobytes(), ends_b.tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    starts: list[tuple[int, int, int, bool]] = []  # first pair of a stretch, its length, and whether its tokens end together
    i, j, stop = 0, 0, len(list_a)
    while i < stop:
        length, step = 0, 1
        while i + length < stop and bytes_a[(i + length) * width:(i + length + step) * width] == bytes_b[(j + length) * width:(j + length + step) * width]:
            length += step
            step *= 2
        while step > 1:
            step //= 2
            if bytes_a[(i + length) * width:(i + length + step) * width] == bytes_b[(j + length) * width:(j + length + step) * width]:
                length += step
        length = min(length, stop - i)
        if length:
            starts.append((i, j, length, True))
            i, j = i + length, j + length
        if i < stop:
            a, b = list_a[i], list_b[j]
            while a != b:
                starts.append((i, j, 1, False))
                if a < b:
                    i += 1
                    a = list_a[i]
                else:
                    j += 1
                    b = list_b[j]
    first_a, first_b, lengths, closed = np.array(starts, np.int64).reshape(-1, 4).T
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first_a, lengths) + inside, np.repeat(first_b, lengths) + inside, np.repeat(closed, lengths).astype(bool)


class Aligner:
    """Encodes and aligns with one file of byte-pair ranks (a) and one SentencePiece model (b)."""

    def __init__(self, rank_file: str, model_file: str) -> None:
        self.a, self.b = tokenizer(rank_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
        raw_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        raw_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.raw = [(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])) for raw in (raw_a, raw_b)]
        # Each id as text, followed by the mark for "more of this group" or for the end of its side of the group.
        self.names = [np.array([f"{i}{mark}" for mark in marks for i in range(len(raw))], object) for raw, marks in ((raw_a, ",|"), (raw_b, ",;"))]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text the ids of both; none if either doesn't spell the text with a space in front."""
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            wanted = b" " + text.encode()
            ids = [np.array(x, np.int64) for x in ((self.a.encode_ordinary(" " + text), b) if text else ((), ()))]
            if text and all(stretches(*raw, own).tobytes() == wanted for raw, own in zip(self.raw, ids)):
                found.append(tuple(ids))
            else:
                found.append((ids[0][:0], ids[1][:0]))
        return found

    def align(self, texts: list[str]) -> pa.StructArray:
        """Per text ``n_a, n_b, n_groups, groups, links``."""
        encoded = self.encode(texts)
        counts = np.array([[len(a), len(b)] for a, b in encoded], np.int64).reshape(-1, 2)
        a, b = (np.concatenate(ids) for ids in zip(*encoded))
        at_a, at_b, closed = align(*(np.cumsum(np.diff(start)[ids]) for (_, start), ids in zip(self.raw, (a, b))))
        # Tokens of a group stand together: those of a, then those of b.
        last_a, last_b = at_a[closed], at_b[closed]
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = self.names[0][a + ends_a * (len(self.names[0]) // 2)]
        names[np.arange(len(b)) + last_a[group_b] + 1] = self.names[1][b + ends_b * (len(self.names[1]) // 2)]
        stops = np.cumsum(counts.sum(1))
        groups = ["".join(names[stop - size:stop].tolist())[:-1] for stop, size in zip(stops.tolist(), counts.sum(1).tolist())]
        # Equal links of one text become one, with the number of times.
        text = np.searchsorted(np.cumsum(counts[:, 0]), at_a, "right")
        size_a, size_b = (len(start) - 1 for _, start in self.raw)
        links, times = np.unique((text * size_a + a[at_a]) * size_b + b[at_b], return_counts=True)
        of_text, pair = np.divmod(links, size_a * size_b)
        structs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (*np.divmod(pair, size_b), times)], ["a", "b", "times"])
        offsets = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
        n_groups = np.bincount(text[closed], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [*map(pa.array, (counts[:, 0], counts[:, 1], n_groups)), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), structs)],
            ["n_a", "n_b", "n_groups", "groups", "links"])


@lru_cache(maxsize=2)
def aligner(rank_file: str, model_file: str) -> Aligner:
    """One per worker process and pair of vocabularies."""
    return Aligner(rank_file, model_file)


def align_tokens(docs: DataFrame, rank_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of each whole text by two tokenizers, cut where both have an end.

    One row per document: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups``
    (as ``a1,a2|b1;a3|b2,b3``, ids in order), ``links`` (which ids overlap, and how often)
    and ``block`` (documents read together, for :func:`link_strength`). Both tokenizers see
    the text with a space in front; special tokens in it are plain text. Null and empty texts
    have no tokens, nor have texts that a vocabulary doesn't spell byte by byte. Repeated rows
    give repeated results. Both files must be readable on every executor.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, seen = aligner(rank_file, model_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                found = known.align([t or "" for t in part.column(1).to_pylist()])
                block = np.full(part.num_rows, (task << 32) + seen // 2048, np.int64)
                seen += part.num_rows
                yield pa.RecordBatch.from_arrays([part.column(0), *found.flatten(), pa.array(block)], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "block"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(work, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links {LINKS}, block long")


def link_strength(aligned: DataFrame) -> DataFrame:
    """Set each document's links against the whole corpus: adds ``n_links, n_best, count_sum``.

    ``aligned`` has the columns ``links`` and ``block`` of :func:`align_tokens`, written to
    storage, as it is read twice; both are dropped. A pair of ids counts the documents that
    have it linked. ``count_sum`` adds the counts over a document's links, and ``n_best``
    tells how many of them have the highest count that their first id has, ties included.
    """
    kept = [c for c in aligned.columns if c not in ("links", "block")]
    asked = aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link.a", "link.b").agg(F.count("*").alias("documents"))
    counts = asked.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    best = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select(F.col("block").alias("asking"), "a", "b").join(known, ["a", "b"])

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        links = documents.column("links").combine_chunks()
        code = lambda rows: rows[0].to_numpy().astype(np.int64) << 32 | rows[1].to_numpy()
        pairs = links.flatten()
        order = np.argsort(codes := code([known.column(c).combine_chunks() for c in ("a", "b")]))
        at = order[np.searchsorted(codes, code(pairs.flatten()), sorter=order)] if len(pairs) else np.empty(0, np.int64)
        times = pairs.field("times").to_numpy().astype(np.int64)
        totals = []
        ends = np.concatenate(([0], np.cumsum([n or 0 for n in links.value_lengths().to_pylist()])))
        for value in (np.ones(len(known), np.int64), known.column("best").to_numpy().astype(np.int64), known.column("count").to_numpy()):
            sums = np.concatenate(([0], np.cumsum(times * value[at])))
            totals.append(pa.array(sums[ends[1:]] - sums[ends[:-1]]))
        return pa.Table.from_arrays([*(documents.column(c) for c in kept), *totals], [*kept, "n_links", "n_best", "count_sum"])

    schema = aligned.select(*kept).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return aligned.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(look_up, schema)
