"""Vectorised views of the texts in an Arrow batch: bytes, words and 64-bit word hashes.

Texts are read as one byte array in slices of bounded size, each text closed
by a line break, so a task's memory does not depend on how many or how long
the texts of a batch are (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_RATIO = 0x9E3779B97F4A7C13
_INVERSE = pow(_RATIO, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class TextSlice(NamedTuple):
    """Rows ``start`` to ``stop`` of a batch; text i is ``data[offsets[i]:offsets[i + 1] - 1]``."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words; text i holds the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a column in slices of about ``size`` bytes; null reads as empty."""
    rows = len(column)
    if not rows:
        return
    lengths = np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64)
    closed = np.append(0, np.cumsum(lengths + 1))
    nothing, line_break = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    start = 0
    while start < rows:
        stop = int(np.searchsorted(closed, closed[start] + size, "right")) - 1
        stop = min(rows, max(start + 1, stop))
        texts = column.slice(start, stop - start)
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
        texts = pc.fill_null(pc.cast(texts, pa.large_string()), nothing)
        data = pc.binary_join_element_wise(texts, nothing, line_break).buffers()[2]
        part = np.frombuffer(data, np.uint8)[: closed[stop] - closed[start]]
        if lower:
            part = part + ((part >= 65) & (part <= 90)).view(np.uint8) * np.uint8(32)
        yield TextSlice(start, stop, part, closed[start : stop + 1] - closed[start])
        start = stop


def not_space(data: np.ndarray) -> np.ndarray:
    """True for every byte but the space, tab, line feed, vertical tab, form feed and return."""
    return (data != 32) & ((data < 9) | (data > 13))


def letters_and_digits(lowered: np.ndarray) -> np.ndarray:
    """True for ASCII digits and lower-case letters and for every byte of a non-ASCII character."""
    return (lowered >= 128) | ((lowered >= 97) & (lowered <= 122)) | ((lowered >= 48) & (lowered <= 57))


def find_words(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of True in ``inside``; the line break that closes each text ends its last word."""
    steps = np.diff(inside.view(np.int8), prepend=np.int8(0))
    starts = np.flatnonzero(steps == 1)
    ends = np.flatnonzero(steps == -1)
    return Words(starts, ends, np.searchsorted(starts, offsets))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash ratio's powers and inverse powers 0 to count - 1, modulo 2^64."""
    both = []
    for ratio in (_RATIO, _INVERSE):
        table = np.full(count, ratio, np.uint64)
        table[:1] = 1
        both.append(np.multiply.accumulate(table))
    return both[0], both[1]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return keys ^ (keys >> np.uint64(33))


class RangeHasher:
    """64-bit polynomial hashes of byte ranges of one slice after another."""

    def __init__(self) -> None:
        self._powers = powers(0)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.sums(_BYTE_CODES[data], starts, ends)

    def sums(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ranges of a sequence of 64-bit codes."""
        if len(codes) >= len(self._powers[0]):
            self._powers = powers(len(codes) * 5 // 4 + 1)
        up, down = self._powers
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts])


def hash_phrase(words: list[str], hasher: RangeHasher) -> list[int]:
    """The hashes that single words get in a text."""
    data = np.frombuffer(" ".join(words).encode() + b"\n", np.uint8)
    found = find_words(data > 32, np.array([0, len(data)]))
    return [int(h) for h in hasher(data, found.starts, found.ends)]
