"""Fingerprints of byte strings around content-defined places of a text.

Every string of LENGTH bytes has one anchor: the place inside it whose next GRAM bytes
have the smallest hash. Equal strings have equal anchors at equal offsets, so texts that
share a long string share an anchored suffix, while only one place in about eighty needs
to be indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LENGTH = 200
GRAM = 48
_SEEDS = np.random.default_rng(2024)
_CODES = _SEEDS.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_SEEDS.integers(2**60, 2**62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), 2**64))))
    return out[:count]


class Hashes:
    """Hash of any substring of one text in constant time, from polynomial prefix sums."""

    powers = _powers(_BASE, 1 << 16)
    inverses = _powers(_INVERSE, 1 << 16)

    def __init__(self, text: np.ndarray) -> None:
        if len(text) >= len(Hashes.powers):
            Hashes.powers, Hashes.inverses = (_powers(b, 2 * len(text)) for b in (_BASE, _INVERSE))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_CODES[text] * self.powers[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverses[: len(self.sums) - length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of all bits over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Anchors:
    place: np.ndarray  # where the anchored suffix begins
    first: np.ndarray  # first and last start of the strings that belong to the anchor
    last: np.ndarray


def anchors(hashes: Hashes) -> Anchors:
    """The anchors of a text, in order; none if it is shorter than LENGTH."""
    if len(hashes.sums) <= LENGTH:
        return Anchors(*(np.empty(0, np.int64),) * 3)
    grams = hashes.runs(GRAM)
    low = ((mixed(grams) >> np.uint64(40)) << np.uint64(40)) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < wanted:
        low = np.minimum(low[: len(low) - (wanted - width)], low[wanted - width:])
    place = (low & np.uint64(2**40 - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return Anchors(place[first], first, np.append(first[1:], len(place)) - 1)


def neighbourhoods(hashes: Hashes, found: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor the hash of its gram, and that of all its strings together with their extent."""
    core = hashes.of(found.place, found.place + GRAM)
    extent = (found.place - found.first) * 65536 + found.last - found.place + LENGTH
    return core, mixed(hashes.of(found.first, found.last + LENGTH) + extent.astype(np.uint64))
