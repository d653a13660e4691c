"""Near-duplicate detection with 64-bit similarity fingerprints.

Fingerprints link when few of their bits differ. Links are found by meeting in the
middle: each distinct fingerprint emits every variant within half the distance, and
two fingerprints that are close share a variant. An odd distance of three leaves one
bit over. It is absorbed by leaving out one of four 16-bit blocks in turn: variants
differ by at most one of the other 48 bits, and inside a bucket of equal variants the
left-out blocks may still differ.

A bucket holds distinct fingerprints only, at most 49 * 65,536 of them however large
the corpus or a group of copies is. Within it, links are found without comparing all
pairs: each fingerprint marks the block values within one bit of it that its variant
leaves free, and marked values that are equal or one bit apart join their owners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.components import connected_components
from aqlake.llm.frames import settle

MAX_DISTANCE = 3
BLOCKS, BLOCK_BITS = 4, 16
CHUNK = 1_000_000


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """Majority bits of the hashes of all runs of ``words`` words, as an unsigned number."""
    found = (text or b"").lower().split()  # bytes: only ASCII letters and blanks count
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(words, len(found))
    starts, ends = starts[: len(found) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], seed) for i, j in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def _without_block(prints: np.ndarray, block: int) -> np.ndarray:
    """The 48 bits outside a block, with the block's number above them."""
    low = np.uint64((1 << BLOCK_BITS * block) - 1)
    rest = (prints & low) | ((prints >> np.uint64(BLOCK_BITS)) & ~low)
    return (rest & np.uint64((1 << 48) - 1)) | np.uint64(block << 48)


def variants(prints: np.ndarray) -> np.ndarray:
    """Bucket keys of each fingerprint: for each block left out, the rest as is and with each bit flipped."""
    flips = np.concatenate(([0], 1 << np.arange(48))).astype(np.uint64)
    return np.stack([_without_block(prints, b)[:, None] ^ flips for b in range(BLOCKS)], axis=1).reshape(len(prints), -1)


def _emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for i in range(0, len(prints), 2048):
            some = prints[i:i + 2048]
            keys = variants(some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(some, keys.shape[1]).view(np.int64))], ["key", "print"])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links with the same components: each node with the least one it reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (x, y, label[x], label[y]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def bucket_links(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within whole buckets, given rows sorted by key."""
    block = (keys >> np.uint64(48)) & np.uint64(3)
    value = (prints >> (block * np.uint64(BLOCK_BITS))) & np.uint64(0xFFFF)
    rest = np.zeros_like(keys)
    for b in range(BLOCKS):
        rest = np.where(block == b, _without_block(prints, b), rest)
    bucket = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1]))).astype(np.uint64)
    place = (bucket << np.uint64(BLOCK_BITS)) | value
    bits = (1 << np.arange(BLOCK_BITS)).astype(np.uint64)
    free = rest == keys  # no bit flipped yet: the one flip may fall into the block
    marked = np.concatenate((place, (place[free][:, None] ^ bits).ravel()))
    owners = np.concatenate((prints, np.repeat(prints[free], BLOCK_BITS)))
    order = np.argsort(marked, kind="stable")
    marked, owners = marked[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], marked[1:] != marked[:-1])))
    places, heads = marked[first], owners[first]
    a, b = [np.repeat(heads, np.diff(np.append(first, len(marked))))], [owners]
    for bit in bits:
        near = places ^ bit
        at = np.minimum(np.searchsorted(places, near), len(places) - 1)
        hit = (places[at] == near) & (places < near)
        a.append(heads[hit])
        b.append(heads[at[hit]])
    a, b = np.concatenate(a), np.concatenate(b)
    close = (a != b) & (np.bitwise_count(a ^ b) <= MAX_DISTANCE)
    return a[close], b[close]


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by key. Holds one bucket and a bounded number of shared rows."""
    def linked(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        a, b = bucket_links(*(np.concatenate(x) for x in zip(*parts)))
        a, b = spanning_links(a, b)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    held = (np.empty(0, np.uint64), np.empty(0, np.uint64))
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    kept = 0
    for batch in _and_end(batches):
        if batch is not None:
            keys, prints = (np.concatenate((h, batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64))) for i, h in enumerate(held))
            whole = np.searchsorted(keys.view(np.int64), keys.view(np.int64)[-1]) if len(keys) else 0
            held = (keys[whole:], prints[whole:])
            keys, prints = keys[:whole], prints[:whole]
        else:
            keys, prints = held
        same = keys[1:] == keys[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(keys) else np.empty(0, bool)
        if shared.any():
            parts.append((keys[shared], prints[shared]))
            kept += int(shared.sum())
        if parts and (kept >= CHUNK or batch is None):
            yield linked(parts)
            parts, kept = [], 0


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` whose components are those of all fingerprints at most three bits apart.

    ``prints`` has distinct fingerprints in column ``print``, as signed longs.
    """
    rows = prints.select("print").mapInArrow(_emit_variants, "key long, print long")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_link_buckets, "a long, b long")


def near_copies(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, print`` (signed long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest id that links lead to. ASCII capitals count as
    small letters. Texts shorter than ``words`` words are one shingle; null and empty
    texts have the fingerprint zero and are linked like others. Repeated rows are kept;
    null ids get a component like others, but name none unless all its ids are null.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    id_type = docs.schema[id_col].dataType.simpleString()
    marks = settle(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
                   .mapInArrow(fingerprints, f"doc_id {id_type}, print long"))
    groups = settle(marks.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_fingerprints(groups))
    rooted = settle(groups.join(roots, groups["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root")))
    least = settle(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    named = settle(rooted.join(least, "root").select("print", "component_id"))
    return marks.join(named, "print").select("doc_id", "print", "component_id")
