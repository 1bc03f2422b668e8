"""Vectorised words, lines and hashes over batches of whole texts.

A batch of texts becomes one byte array in which every text ends with a line
feed, so that no word or line crosses from one text into the next.  Prefix sums
of polynomials over the bytes then give the hash of any byte range with one
subtraction and one product, whatever its length.  They are taken modulo a
prime at two points: modulo a power of two, some long ranges would have equal
hashes at every point.

A word is a run of bytes other than the six ASCII white-space characters; on
UTF-8 that equals the same rule over code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
PRIME = np.uint64((1 << 31) - 1)
#: Where the polynomials are taken: two arbitrary numbers below the prime.
POINTS = (1_103_515_245, 1_812_433_253)
ASCII_SPACE = (9, 10, 11, 12, 13, 32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit integers over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _reduced(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers modulo ``PRIME``; as that is a power of two less one, folding the bits does it."""
    for _ in range(2):
        x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a base modulo ``PRIME``."""
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate((found, _reduced(found * np.uint64(pow(base, len(found), int(PRIME))))))
    return found[:count]


@cache
def _usual_powers(base: int) -> np.ndarray:
    """The powers that a run of texts needs, kept by the worker in four bytes each."""
    return _powers(base, CHUNK_BYTES + 1).astype(np.uint32)


def _powers_up_to(base: int, count: int) -> np.ndarray:
    return _usual_powers(base)[:count] if count <= CHUNK_BYTES + 1 else _powers(base, count)


class Texts:
    """A run of texts as one byte array; text ``i`` is ``data[starts[i]:ends[i]]``."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        joined = pc.binary_join_element_wise(column, *pa.array(["", "\n"], pa.large_string()))
        if isinstance(joined, pa.ChunkedArray):
            joined = joined.combine_chunks()
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        if lower:
            data = data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)
        self.data = data
        self.starts = bounds[:-1] - bounds[0]
        self.ends = bounds[1:] - bounds[0] - 1
        self._sums: list[np.ndarray] | None = None

    @classmethod
    def of_bytes(cls, pieces: list[bytes]) -> Texts:
        """The same for byte strings, which may be cut inside a character."""
        texts = cls(pa.array([], pa.string()))
        sizes = np.array([len(p) for p in pieces], np.int64)
        texts.data = np.frombuffer(b"\n".join([*pieces, b""]), np.uint8)
        texts.ends = np.cumsum(sizes + 1) - 1
        texts.starts = texts.ends - sizes
        return texts

    def __len__(self) -> int:
        return len(self.starts)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal ranges have equal hashes wherever they stand."""
        if self._sums is None:
            codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) >> np.uint64(34)
            values = codes[self.data]
            self._sums = [np.zeros(len(self.data) + 1, np.uint64) for _ in POINTS]
            for point, sums in zip(POINTS, self._sums, strict=True):
                np.cumsum(_reduced(values * _powers_up_to(point, len(values))), out=sums[1:])
        found = np.zeros(len(starts), np.uint64)
        for point, sums in zip(POINTS, self._sums, strict=True):
            inverse = _powers_up_to(pow(point, -1, int(PRIME)), len(self.data) + 1)[starts]
            found = (found << np.uint64(32)) | _reduced(_reduced(sums[ends] - sums[starts]) * inverse)
        return mix(found)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets where words start and end, in text order."""
        in_word = np.ones(256, np.int8)
        in_word[list(ASCII_SPACE)] = 0
        edge = np.diff(in_word[self.data], prepend=np.int8(0))
        return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

    def first_words(self, word_starts: np.ndarray) -> np.ndarray:
        """For each text, and one past the last, the index of its first word."""
        return np.searchsorted(word_starts, np.append(self.starts, len(self.data)))


def row_runs(texts: pa.Array, most: int) -> Iterator[slice]:
    """Cut a column of texts into runs of about ``most`` bytes, at least one text each."""
    sizes = pc.binary_length(texts.cast(pa.large_string())).fill_null(0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes + 1), 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
        yield slice(start, stop)
        start = stop


def text_runs(batch: pa.RecordBatch, column: str, lower: bool = False) -> Iterator[tuple[slice, Texts]]:
    """Whole texts in runs that fit the processor's cache."""
    texts = batch.column(column)
    for rows in row_runs(texts, CHUNK_BYTES):
        yield rows, Texts(texts.slice(rows.start, rows.stop - rows.start), lower)


def batch_runs(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """The batches, those with long texts cut further, so that none holds much more than ``most`` bytes of text."""
    for batch in batches:
        for rows in row_runs(batch.column(column), most):
            yield batch.slice(rows.start, rows.stop - rows.start)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` neighbouring word hashes (none if there are fewer words)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : k + count]
    return mix(total)


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a batch, every word as its number there, and where each text's words start.

    The last has one entry more than texts.  A text may have empty words at its ends.
    """
    split = pc.ascii_split_whitespace(column.cast(pa.large_string()).fill_null(""))
    coded = split.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
