"""Sampled subword segmentations: encode and decode with a SentencePiece vocabulary.

A text's lattice has a node at every character and an edge for every piece of the
vocabulary that is spelled there; each path is a segmentation. A path's probability is
the product of its pieces' weights, divided by the sum of that over all paths.
Words that no piece connects, and marks that no piece connects with the word before them,
have lattices of their own, which are built for many new ones at a time and remembered.
When the memory for them is full, words that have occurred only once since the last time
make room.

``k`` distinct segmentations are drawn without replacement by perturbing all
segmentations' log-probabilities with Gumbel noise and taking the ``k`` largest. They
are not listed: a best-first search keeps sets of segmentations in a queue, each with
the exact maximum of its noisy values. The best set gives its best member, and what is
left of it is split by the first piece that differs.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
KNOWN_NODES = 3 * 2**18  # a worker that remembers more, some 60 MB, keeps only words that came back
TEXTS_AT_ONCE = 64
SLOTS, SPREAD = 2**18, 0x1E3779B97F4A7C15  # of the table of steps, for vocabularies of up to some 100,000 pieces at full speed
SKEW = 10.0  # added to merge ranks, so that the first pieces don't outweigh all others


def stretches(flat: np.ndarray, start: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The named stretches of a flat array, one after another."""
    begin = start[which]
    sizes = start[which + 1] - begin
    ends = np.cumsum(sizes)
    return flat[np.repeat(begin - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Segmenter:
    """Samples and decodes segmentations with one SentencePiece model file."""

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        # A merge vocabulary holds ranks, not probabilities; frequencies fall about as one over the rank.
        self.rarest = -math.log(SKEW + size)
        self.weight = np.full(size, self.rarest)
        self.weight[plain] = [-math.log(SKEW + min(-self.model.get_score(i), size)) for i in plain]
        self.apart = self._apart([pieces[i] for i in plain])
        # The vocabulary as a tree: a state for every beginning of a piece, with the piece's id if it is whole.
        begun = {text: n for n, text in enumerate(sorted({pieces[i][:n] for i in plain for n in range(len(pieces[i]) + 1)}))}
        steps = sorted((begun[text[:-1]] << 21 | ord(text[-1]), n) for text, n in begun.items() if text)
        self._hash(*np.array(steps, np.int64).T)
        self.whole = np.full(len(begun), -1, np.int32)
        self.whole[[begun[pieces[i]] for i in plain]] = plain
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        raw = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else p.replace(SPACE, " ").encode()
               for i, p in enumerate(pieces)]
        self.raw, self.raw_start = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        self.forget()

    @staticmethod
    def _apart(pieces: list[str]) -> re.Pattern:
        """Matches the parts of a text, one after another, that no piece connects."""
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            return re.compile("(?s:.+)")
        inner = [piece.lstrip(SPACE) for piece in pieces]
        # Only these characters connect a word with the marks after it, and marks with the word after them.
        word_end, mark, mark_end, word = (
            "[" + "".join(map(re.escape, sorted({found for piece in inner for found in re.findall(joint, piece)}))) + "]"
            for joint in (r"\w(?=\W)", r"(?<=\w)\W", r"\W(?=\w)", r"(?<=\W)\w"))
        after = rf"(?:(?<={word_end}){mark}[^ ]*)?" if mark != "[]" else ""
        before = rf"(?:(?<={mark_end}){word}[^ ]*)?" if word != "[]" else ""
        return re.compile(rf" *(?:\w+{after}|[^ \w]+{before})| +")

    def _hash(self, steps: np.ndarray, reached: np.ndarray) -> None:
        """A table of steps in the tree; a step whose slot is taken goes to the next free one."""
        self.steps, self.reached = np.full(SLOTS + len(steps), -1, np.int64), np.full(SLOTS + len(steps), -1, np.int32)
        slot = steps * SPREAD >> 32 & SLOTS - 1
        while len(steps):
            _, first = np.unique(slot, return_index=True)
            placed = np.zeros(len(steps), bool)
            placed[first[self.steps[slot[first]] < 0]] = True
            self.steps[slot[placed]], self.reached[slot[placed]] = steps[placed], reached[placed]
            steps, reached, slot = steps[~placed], reached[~placed], slot[~placed] + 1

    def _step(self, wanted: np.ndarray) -> np.ndarray:
        """The state that each step leads to, or -1."""
        slot = wanted * SPREAD >> 32 & SLOTS - 1
        there = self.steps[slot]
        further = np.flatnonzero((there != wanted) & (there >= 0))
        while len(further):
            slot[further] += 1
            there = self.steps[slot[further]]
            further = further[(there != wanted[further]) & (there >= 0)]
        return np.where(self.steps[slot] == wanted, self.reached[slot], -1).astype(np.int64)

    def forget(self) -> None:
        self.words: dict[str, int] = {}  # each word's first node
        self.nodes = self.edges = 0
        # By node: its first edge, how many it has, whether every path meets it, and whether the word that begins there came back.
        self.first, self.count, self.always, self.again = np.empty(0, np.int64), np.empty(0, np.int16), np.empty(0, bool), np.empty(0, bool)
        # By edge: piece, characters, log-probability at its node, and the probability of the node's other edges and of those up to it.
        self.piece, self.length = np.empty(0, np.int32), np.empty(0, np.int16)
        self.log_prob, self.rest, self.upto = np.empty(0), np.empty(0, np.float32), np.empty(0, np.float32)

    def _add(self, by_node: dict[str, np.ndarray], by_edge: dict[str, np.ndarray]) -> None:
        """Append nodes and edges."""
        nodes, edges = len(by_node["first"]), len(by_edge["piece"])
        for used, more, columns in ((self.nodes, nodes, by_node), (self.edges, edges, by_edge)):
            for name, values in columns.items():
                held = getattr(self, name)
                if used + more > len(held):  # pages that are not written to take no memory
                    held, old = np.empty(max(KNOWN_NODES * (1 if columns is by_node else 3), 2 * (used + more)), held.dtype), held
                    held[:used] = old[:used]
                    setattr(self, name, held)
                held[used:used + more] = values
        self.nodes, self.edges = self.nodes + nodes, self.edges + edges

    def _make_room(self) -> None:
        """Keep the words that came back, or none if they are too many."""
        start = np.fromiter(self.words.values(), np.int64, len(self.words))
        again = self.again[start]
        kept, start = list(compress(self.words, again.tolist())), start[again]
        sizes = np.fromiter(map(len, kept), np.int64, len(kept)) + 1
        if sizes.sum() > KNOWN_NODES // 2:
            kept, start, sizes = [], start[:0], sizes[:0]
        ends = np.cumsum(sizes)
        nodes = np.repeat(start - ends + sizes, sizes) + np.arange(sizes.sum())
        counts = self.count[nodes]
        after = np.cumsum(counts, dtype=np.int64)
        edges = np.repeat(self.first[nodes] - after + counts, counts) + np.arange(counts.sum())
        by_node = {"first": after - counts, "count": counts, "always": self.always[nodes], "again": np.zeros(len(nodes), bool)}
        by_edge = {name: getattr(self, name)[edges] for name in ("piece", "length", "log_prob", "rest", "upto")}
        self.forget()
        self._add(by_node, by_edge)
        self.words = dict(zip(kept, (ends - sizes).tolist()))

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece at every character: its place, length and id."""
        at, state, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
        length = 0
        while len(at):
            state = self._step(state << 21 | text[at + length])
            going = state >= 0
            length += 1
            at, state = at[going], state[going]
            piece = self.whole[state]
            some = piece >= 0
            found.append((at[some], np.full(np.count_nonzero(some), length), piece[some]))
            if length == 1:  # characters that the vocabulary doesn't have are spelled in bytes
                lacking = np.ones(len(text), bool)
                lacking[found[0][0]] = False
                lacking = np.flatnonzero(lacking)
                codes = text[lacking]
                found.append((lacking, np.ones(len(lacking), np.int64), np.where(codes < 128, self.bytes[codes & 127], self.size + codes)))
            going = at + length < len(text)
            at, state = at[going], state[going]
        place, lengths, piece = (np.concatenate(x) for x in zip(*found))
        return place, lengths, piece

    def _learn(self, words: list[str]) -> None:
        """Add the lattices of new words, each with the spaces before it."""
        # No piece has a null character, so none reaches from one word into the next.
        text = np.frombuffer("\0".join([*words, ""]).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        place, length, piece = self._edges(text)
        size = len(text)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.words.update(zip(words, (self.nodes + np.cumsum(sizes) - sizes).tolist()))
        always = np.cumsum(np.bincount(place + 1, minlength=size + 1) - np.bincount(place + length, minlength=size + 1)) == 0
        # Nodes by the way to the next one that every path meets, the nearest first, and each one's edges, the longest first.
        ends = np.flatnonzero(always)
        far = np.repeat(ends[1:], np.diff(ends)) - np.arange(size)
        order = np.argsort((far[place] * size + place) * (int(length.max()) + 1) - length)
        place, length, piece = place[order], length[order], piece[order]
        head = np.flatnonzero(np.diff(place, prepend=-1))
        nodes, counts = place[head], np.diff(head, append=len(place))
        # Sum up the weights of all paths from each node to that next one.
        weight = np.where(piece < self.size, self.weight[np.minimum(piece, self.size - 1)], self.rarest)
        ahead, onward = place + length, np.zeros(size + 1)
        total, most = np.empty(size), np.empty(size)
        levels = [0, *(np.flatnonzero(np.diff(far[nodes])) + 1).tolist(), size]
        for a, b in zip(levels, levels[1:]):
            begin, end = head[a], head[b] if b < size else len(place)
            here, starts = weight[begin:end], head[a:b] - begin
            here += onward[ahead[begin:end]]
            most[a:b] = top = np.maximum.reduceat(here, starts)
            total[a:b] = top + np.log(np.add.reduceat(np.exp(here - np.repeat(top, counts[a:b])), starts))
            onward[nodes[a:b]] = np.where(always[nodes[a:b]], 0.0, total[a:b])
        log_prob = weight - np.repeat(total, counts)
        prob = np.exp(log_prob)
        # What the likeliest edge leaves is not found by subtraction from one, which may leave nothing.
        likeliest = weight == np.repeat(most, counts)
        others = np.add.reduceat(np.where(likeliest, 0.0, prob), head)
        if np.count_nonzero(likeliest) > size:
            others += (np.add.reduceat(likeliest.astype(float), head) - 1) * np.exp(most - total)
        sums = np.cumsum(prob)
        upto = sums - np.repeat((sums - prob)[head], counts)
        upto[head + counts - 1] = np.inf
        first, count = np.empty(size, np.int64), np.empty(size, np.int64)
        first[nodes], count[nodes] = self.edges + head, counts
        self._add({"first": first, "count": count, "always": always[:-1], "again": np.zeros(size, bool)},
                  {"piece": piece, "length": length, "log_prob": log_prob, "rest": np.where(likeliest, np.repeat(others, counts), 1 - prob), "upto": upto})

    def lattices(self, texts: list[str]) -> list[np.ndarray]:
        """For each whole text the node at every character, with the space that the encoder puts in front.

        They are good until the next call, which may forget them.
        """
        if self.nodes > KNOWN_NODES:
            self._make_room()
        spaced = [" " + t.replace(SPACE, " ") if t else "" for t in texts]  # the encoder takes its own mark for a space
        words = [self.apart.findall(t) for t in spaced]
        flat = [word for own in words for word in own]
        start, sizes = np.fromiter(map(self.words.get, flat, repeat(-1)), np.int64, len(flat)), np.fromiter(map(len, flat), np.int64, len(flat))
        new = np.flatnonzero(start < 0)
        self.again[start[start >= 0]] = True
        if len(new):
            lacking = [flat[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(lacking)))
            start[new] = [self.words[word] for word in lacking]
        ends = np.cumsum(sizes)
        nodes = np.repeat(start - ends + sizes, sizes) + np.arange(sizes.sum())
        return np.split(nodes, np.append(0, ends)[np.cumsum([len(own) for own in words[:-1]], dtype=np.int64)]) if words else []

    def _walk(self, first: np.ndarray, always: np.ndarray, now: np.ndarray, even: np.ndarray, edges: np.ndarray) -> None:
        """Draw an edge at each place in ``now`` and onwards, up to the next place that every path meets."""
        while len(now):
            drawn, chance = first[now], even[now]
            more = np.flatnonzero(chance >= self.upto[drawn])
            while len(more):
                drawn[more] += 1
                more = more[chance[more] >= self.upto[drawn[more]]]
            edges[now] = drawn
            now = now + self.length[drawn]
            now = now[~always[now]]

    def sample(self, texts: list[np.ndarray], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to k distinct segmentations: piece ids, log-probability, chance of being among the k.

        The texts are drawn from together, but each depends on its own seed alone.
        """
        nodes = np.concatenate([*texts, np.empty(0, np.int64)])
        stops = np.cumsum([len(t) for t in texts]).tolist()
        first, always = self.first[nodes], np.append(self.always[nodes], True)
        starts = np.flatnonzero(always[:-1])
        rngs = [np.random.Generator(np.random.Philox(seed & (2**64 - 1))) for seed in seeds]
        taken: list[list[tuple[np.ndarray, float]]] = [[] for _ in texts]
        # Entries: noisy maximum (negated), number, place where the free part starts, edges before it, edges ruled out there.
        queues = [[(math.log(rng.exponential()), 0, stop - len(t), np.empty(0, np.int64), ())] if len(t) else [] for t, stop, rng in zip(texts, stops, rngs)]
        even, number = np.empty(len(nodes)), 0
        for draw in range(k):
            edges, free = np.full(len(nodes), -1), np.zeros(len(nodes), bool)
            drawing, begun = [], []
            for n, queue in enumerate(queues):
                if not queue:
                    continue
                value, _, place, chosen, barred = heapq.heappop(queue)
                rngs[n].random(out=even[place:stops[n]])
                free[place + 1:stops[n]] = True
                chances, then = None, place
                if barred:
                    chances = np.exp(self.log_prob[first[place]:first[place] + self.count[nodes[place]]])
                    chances[[b - first[place] for b in barred]] = 0
                    ends = chances.cumsum()
                    edges[place] = first[place] + ends.searchsorted(even[place] * ends[-1], "right")
                    then = place + int(self.length[edges[place]])
                if not (barred and always[then]):
                    begun.append(then)
                drawing.append((n, value, place, chosen, barred, chances))
            # The stretches between places that every path meets are independent, so all are walked at once.
            self._walk(first, always, np.concatenate((np.array(begun, np.int64), starts[free[starts]])), even, edges)
            for n, value, place, chosen, barred, chances in drawing:
                met = np.flatnonzero(edges[place:stops[n]] >= 0)
                fixed, choice = len(chosen), np.concatenate((chosen, edges[place:stops[n]][met]))
                before = np.concatenate(([0.0], np.cumsum(self.log_prob[choice])))
                taken[n].append((choice, float(before[-1])))
                # What is left: equal up to a place, and another edge there.
                left = self.rest[choice[fixed:]]
                if barred:
                    chances[choice[fixed] - first[place]] = 0
                    left[0] = chances.sum()
                with np.errstate(divide="ignore"):
                    noisy = before[fixed:-1] + np.log(left / rngs[n].standard_exponential(len(left)))
                room = k - draw
                best = np.argpartition(-noisy, room - 1)[:room] if len(noisy) > room else np.arange(len(noisy))
                for j in best.tolist():
                    if noisy[j] > -np.inf:
                        number += 1
                        # Gumbel noise, given that it stays below the set's maximum.
                        capped = float(np.logaddexp(value, -noisy[j]))
                        heapq.heappush(queues[n], (capped, number, place + int(met[j]), choice[:fixed + j], (*(barred if j == 0 else ()), int(choice[fixed + j]))))
        found = []
        for own, queue in zip(taken, queues):
            bound = -queue[0][0] if queue else -math.inf
            found.append([(self._pieces(choice), log_prob, 1.0 if bound == -math.inf else float(-np.expm1(-np.exp(min(log_prob - bound, 700.0)))))
                          for choice, log_prob in own] or [(np.empty(0, np.int32), 0.0, 1.0)])
        return found

    def _pieces(self, edges: np.ndarray) -> np.ndarray:
        pieces = self.piece[edges]
        if pieces.max() < self.size:
            return pieces
        return np.array([i for p in pieces.tolist() for i in ((p,) if p < self.size else self.bytes[list(chr(p - self.size).encode())].tolist())], np.int32)

    def decode(self, pieces: np.ndarray) -> str:
        """The text that any segmentation spells; the encoder's added first space goes."""
        return stretches(self.raw, self.raw_start, pieces).tobytes().decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def segmenter(model_file: str) -> Segmenter:
    """One per worker process and model."""
    return Segmenter(model_file)


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct segmentations of each whole text, one row each.

    Columns: ``doc_id``, ``sample`` (from 1, by falling noisy value), ``pieces`` (ids),
    ``log_prob``, ``inclusion`` (the chance that the segmentation is drawn, for weighting)
    and ``restored`` (decoding gives the text back). Draws depend on the id and seed alone.
    Null and empty texts give one row without pieces; texts with fewer than ``k``
    segmentations give as many as they have. Repeated rows give equal samples. A text that
    itself holds the tokenizer's space mark (U+2581) isn't restored: the mark becomes a
    space. The model file must be readable on every executor.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = segmenter(model_file)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(2).to_pylist()]
                rows, found, restored = [], [], []
                for row, (text, samples) in enumerate(zip(texts, known.sample(known.lattices(texts), k, part.column(1).to_pylist()))):
                    for n, drawn in enumerate(samples, 1):
                        rows.append((row, n))
                        found.append(drawn)
                        restored.append(known.decode(drawn[0]) == text)
                ends = np.cumsum([0, *(len(p) for p, _, _ in found)])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array([r for r, _ in rows], pa.int64())), pa.array([n for _, n in rows], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([p for p, _, _ in found]).astype(np.int32))),
                    pa.array([x for _, x, _ in found], pa.float64()), pa.array([x for _, _, x in found], pa.float64()), pa.array(restored)],
                    ["doc_id", "sample", "pieces", "log_prob", "inclusion", "restored"])
        known.forget()  # the worker process stays for later jobs, which need the memory

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"), F.col(text_col).alias("text")) \
        .mapInArrow(sample, f"doc_id {id_type}, sample int, pieces array<int>, log_prob double, inclusion double, restored boolean")
