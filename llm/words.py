"""Words and hashes of whole text columns, computed a few megabytes at a time in numpy.

A word is a run of characters other than space and the ASCII controls tab to carriage
return. These delimiters are single bytes in UTF-8, so words are found in the column's
byte buffer without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240101)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES[_IS_SPACE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


@dataclass
class Words:
    """Words of a run of rows: byte bounds in ``data`` and, per row, the range of its words
    (``first``) and of its bytes (``bounds``)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        head = self.starts[0]
        starts = self.starts - head
        data = self.data[head : self.ends[-1]]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
        return mix(np.add.reduceat(_BYTE_CODES[data] * powers[place], starts))

    def strings(self, which: np.ndarray) -> list[str]:
        """The texts of some words."""
        data = self.data.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def words(texts: pa.Array, lower: bool = True, blanks: str = "") -> Words:
    """The words of every text, in order; null texts have none.

    ``lower`` folds A-Z only. ``blanks`` names further ASCII characters that part words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    rows = len(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + rows + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    fold = (_LOWER if lower else np.arange(256)).astype(np.uint8)
    fold[list(blanks.encode())] = 32
    raw = fold[raw]
    inside = ~_IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(raw, starts, ends, np.searchsorted(starts, bounds), bounds)


def split_unspaced(found: Words) -> Words:
    """The same words, with each character of a script written without spaces as a word of its own.

    These are the three-byte characters from U+0E00 to U+0EFF (Thai, Lao), U+3040 to U+30FF (kana)
    and U+3400 to U+9FFF (Chinese characters).
    """
    data = found.data
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    if not len(lead):
        return found
    point = ((data[lead].astype(np.int32) & 15) << 12) | ((data[lead + 1].astype(np.int32) & 63) << 6) | (data[lead + 2] & 63)
    alone = lead[((point >= 0xE00) & (point < 0xF00)) | ((point >= 0x3040) & (point < 0x3100)) | ((point >= 0x3400) & (point < 0xA000))]
    starts = np.unique(np.concatenate([found.starts, alone, np.setdiff1d(alone + 3, found.ends)]))
    ends = np.unique(np.concatenate([found.ends, alone + 3, np.setdiff1d(alone, found.starts)]))
    return Words(data, starts, ends, np.searchsorted(starts, found.bounds), found.bounds)


def shingles(found: Words, size: int = 5) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as the one shingle; one without words has none.
    """
    codes = found.hashes()
    factors = np.cumprod(np.full(size, np.uint64(0xD6E8FEB86659FD93)))
    rolled = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        rolled += codes[k : k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            short = (codes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
