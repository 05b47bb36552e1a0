"""Hashing many stretches of texts, such as their words, without a string for each.

A stretch has the same number wherever it stands and whatever its case: the sum of
one random number per character, each multiplied by a power for its position.  Sums
over whole texts give those of all stretches by subtraction.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

LETTER, ALPHANUMERIC, VISIBLE = 1, 2, 4
_CLASSES = {LETTER: r"[^\W\d_]+", ALPHANUMERIC: r"[^\W_]+", VISIBLE: r"\S+"}
_BASE = 0x9E3779B97F4A7C13
_AT_ONCE = 2**18
_tables: dict[str, np.ndarray] = {}


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit numbers, by the finalizer of SplitMix64."""
    numbers = (numbers + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    numbers = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _table(name: str) -> np.ndarray:
    """By code point its classes and the number of its lower-case form, and the
    powers; made once in each process."""
    if not _tables:
        everything = np.arange(0x110000, dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
        classes = np.zeros(len(everything), np.uint8)
        for bit, characters in _CLASSES.items():
            for match in re.finditer(characters, everything):
                classes[match.start() : match.end()] |= bit
        # The only capital whose lower-case form has two characters, and the two forms of sigma.
        lower = everything.replace("İ", "i").lower().replace("ς", "σ")
        numbers = _mixed(np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64))
        _tables.update(
            classes=classes, numbers=numbers,
            powers=_powers(_BASE, 2 * _AT_ONCE), inverses=_powers(pow(_BASE, -1, 2**64), _AT_ONCE),
        )
    return _tables[name]


class Stretches:
    """Texts as one row of code points, with a line break around each.

    Text ``i`` begins at ``first[i]`` and ends before ``first[i + 1] - 1``.
    """

    def __init__(self, texts: Iterable[str]) -> None:
        texts = list(texts)
        joined = "\n".join(["", *texts, ""]) if texts else "\n"
        self.codes = np.frombuffer(joined.encode("ascii"), np.uint8) if joined.isascii() else np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.classes = _table("classes")[self.codes]
        self.first = np.cumsum([1, *(len(text) + 1 for text in texts)])

    def runs(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest stretches of such characters."""
        inside = self.classes & kind != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        return edges[::2], edges[1::2]

    def texts_at(self, starts: np.ndarray) -> np.ndarray:
        """The text of each of the places, which are in order."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(np.searchsorted(starts, self.first)))

    def trimmed(self, starts: np.ndarray, ends: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """The stretches from their first to their last character of a kind; those
        without one are left out."""
        run_starts, run_ends = self.runs(kind)
        first, last = np.searchsorted(run_starts, starts), np.searchsorted(run_starts, ends) - 1
        there = first <= last
        return run_starts[first[there]], run_ends[last[there]]

    def numbers(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit number for each stretch, in the order of their starts.

        Only part of the texts is in work at once, unless a single stretch is longer.
        """
        found = np.zeros(len(starts), np.uint64)
        done = 0
        while done < len(starts):
            base = starts[done]
            part = slice(done, done := int(np.searchsorted(starts, base + _AT_ONCE)))
            size = int(ends[part].max() - base)
            powers = _table("powers") if size <= 2 * _AT_ONCE else _powers(_BASE, size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_table("numbers")[self.codes[base : base + size]] * powers[:size], out=sums[1:])
            left = starts[part] - base
            found[part] = (sums[ends[part] - base] - sums[left]) * _table("inverses")[left]
        return found
