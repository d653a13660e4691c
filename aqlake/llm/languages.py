"""Language identification with a small byte-level convolutional network.

A text is cut into fixed-length windows of bytes. Filters of several widths slide over
each window, the strongest answer of each filter is kept, and a softmax turns these
answers into language probabilities; a text's probabilities are the mean over all its
windows. The network is trained here, in numpy, on a bounded sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 512
WIDTHS = (2, 3, 4, 5)
FILTERS = 12
EMBEDDING = 8
BATCH_WINDOWS = 32
UNKNOWN = "und"
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    labels: list[str]
    bytes_: np.ndarray      # 256 x EMBEDDING
    filters: np.ndarray     # widest * EMBEDDING x filters; zero beyond a filter's width
    bias: np.ndarray
    dense: np.ndarray       # filters x labels
    dense_bias: np.ndarray


def _patches(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Each window's embedded byte runs: windows x places x (widest * EMBEDDING)."""
    embedded = model.bytes_[windows]
    runs = np.lib.stride_tricks.sliding_window_view(embedded.reshape(len(windows), -1), max(WIDTHS) * EMBEDDING, axis=1)
    return np.ascontiguousarray(runs[:, ::EMBEDDING])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def window_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    found = [np.maximum((_patches(model, windows[i:i + BATCH_WINDOWS]) @ model.filters).max(1) + model.bias, 0)
             for i in range(0, len(windows), BATCH_WINDOWS)]
    return _softmax(np.concatenate(found) @ model.dense + model.dense_bias)


def cut_windows(text: bytes) -> np.ndarray:
    """All bytes of a text in rows of WINDOW bytes, the last filled up with spaces."""
    row = np.frombuffer(text, np.uint8)
    short = -len(row) % WINDOW
    return ASCII_LOWER[np.concatenate((row, np.full(short, 32, np.uint8)))].reshape(-1, WINDOW)


def train_network(windows: np.ndarray, labels: list[str], epochs: int = 8, seed: int = 0) -> LanguageModel:
    """Fit the network with Adam; max pooling passes each gradient to one place per filter."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    wanted = np.array([names.index(x) for x in labels])
    widths = np.repeat(WIDTHS, FILTERS)
    mask = (np.arange(max(WIDTHS))[:, None] < widths).repeat(EMBEDDING, axis=0)
    model = LanguageModel(
        names, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 1, mask.shape) * mask / np.sqrt(widths * EMBEDDING)).astype(np.float32), np.zeros(len(widths), np.float32),
        rng.normal(0, 0.1, (len(widths), len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    values = [model.bytes_, model.filters, model.bias, model.dense, model.dense_bias]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), BATCH_WINDOWS):
            rows = order[i:i + BATCH_WINDOWS]
            patches = _patches(model, windows[rows])
            answers = patches @ model.filters
            places = answers.argmax(1)
            pooled = np.take_along_axis(answers, places[:, None], 1)[:, 0] + model.bias
            active = np.maximum(pooled, 0)
            error = _softmax(active @ model.dense + model.dense_bias)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            back = (error @ model.dense.T) * (pooled > 0)
            best = patches[np.arange(len(rows))[:, None], places]
            to_patch = back[:, :, None] * model.filters.T
            to_bytes = np.zeros_like(model.bytes_)
            at = windows[rows][np.arange(len(rows))[:, None, None], places[:, :, None] + np.arange(max(WIDTHS))]
            np.add.at(to_bytes, at, to_patch.reshape(*at.shape, EMBEDDING))
            slopes = [to_bytes, np.einsum("bf,bfk->kf", back, best) * mask, back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= (0.003 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """The third of all documents that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_languages(docs: DataFrame, windows_per_language: int = 2000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", seed: int = 0) -> LanguageModel | None:
    """Learn from documents that have a label and are not held out.

    About ``windows_per_language`` documents of each language, drawn by a hash of their
    id, give one window each, from a random place. That bounds what reaches the driver,
    given a bounded number of languages. Without any labelled text there is no model.
    """
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")) \
        .where(F.col("lang").isNotNull() & ~F.coalesce(held_out(F.col("doc_id")), F.lit(False)) & (F.octet_length("text") > 0))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, windows_per_language / n)))), F.col("lang"))
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.greatest(F.octet_length("text") - WINDOW + 1, F.lit(1))).cast("int") + 1
    rows = labelled.where(draw <= share).select("doc_id", "lang", F.substring("text", start, F.lit(WINDOW)).alias("part")).collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["lang"], bytes(r["part"])))
    parts, labels = [bytes(r["part"]) for r in rows], [r["lang"] for r in rows]
    # Beginnings of a few words teach the network to judge short texts as well.
    lengths = np.random.default_rng(seed).integers(4, 120, len(parts))
    parts += [part[:n] for part, n in zip(parts, lengths)]
    return train_network(np.concatenate([cut_windows(part) for part in parts]), labels * 2, seed=seed)


def predict_language(model: LanguageModel | None, text: bytes | None) -> tuple[str, float]:
    if not model or not text or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
        return UNKNOWN, 0.0
    chances = window_probabilities(model, cut_windows(text)).mean(0)
    best = int(chances.argmax())
    return model.labels[best], min(1.0, float(chances[best]))


def detect_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score`` (the mean probability of that language).

    Every byte of every text is read. Null texts, texts without a letter and all texts
    when there is no model get ``und`` with score 0. Nothing but the text is used, so
    equal texts get equal answers; repeated rows and null ids are kept as they are.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict_language(model, t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
