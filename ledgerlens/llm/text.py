"""Words, lines and their hashes over whole Arrow columns of text.

Tasks receive texts as Arrow batches.  The helpers here find words and hash
them with a few NumPy passes over the bytes of many texts at once, so no
Python object is made per word.  A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return; UTF-8 never uses
these bytes inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Bytes of text handled in one NumPy pass; temporary arrays take some 40 times as much.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

# An odd multiplier and its inverse modulo 2**64, for position-free hashes of byte ranges.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
        if len(have) > 4 * SLICE_BYTES:  # one giant text: don't keep its table
            del _powers[base]
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


class Texts:
    """Words and lines of consecutive texts, as positions in their joined bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        filled = ~SPACE[self.data]
        bound = np.zeros(len(data) + 1, bool)
        bound[offsets] = True
        before = np.concatenate(([False], filled[:-1])) if len(data) else filled
        after = np.concatenate((filled[1:], [False])) if len(data) else filled
        self.starts = np.flatnonzero(filled & (bound[:-1] | ~before))
        self.ends = np.flatnonzero(filled & (bound[1:] | ~after)) + 1
        # Index of each text's first word; one more entry than there are texts.
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def _prefix(self) -> np.ndarray:
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers_of(_BASE, len(self.data))
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same wherever its bytes stand."""
        undo = powers_of(_INVERSE, len(self.data) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * undo[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.range_hashes(self.starts, self.ends)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.offsets])

    def per_text_words(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.first])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line; line feeds separate lines."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate((self.offsets[:-1], breaks + 1))
        ends = np.concatenate((breaks, self.offsets[1:]))
        owner = np.concatenate((np.arange(len(self)), np.searchsorted(self.offsets, breaks, "right") - 1))
        order = np.lexsort((starts, owner))
        # Within a text the n-th start belongs to the n-th end.
        owner_of_end = np.concatenate((owner[len(self):], np.arange(len(self))))
        return starts[order], ends[np.lexsort((ends, owner_of_end))], owner[order]


def text_slices(column: pa.Array, lower: bool = False, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Consecutive rows of a string column, some ``max_bytes`` of text at a time
    (a longer text comes alone and whole); a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield slice(row, end), Texts(data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row], lower)
        row = end
