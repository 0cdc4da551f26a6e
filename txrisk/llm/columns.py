"""Text columns as NumPy arrays: bounded slices, words and rolling hashes.

Inside a task, texts arrive as Arrow batches.  The helpers here view them as one byte array with
document bounds, so that words, windows and their hashes are computed without a Python loop over
characters.  Hashes are 64-bit polynomial hashes with a mixing step; they depend on the content
alone, never on the position or the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BASE = 0x5851F42D4C957F2D
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def folded(data: np.ndarray, digits: bool) -> np.ndarray:
    """UTF-8 bytes with Latin letters in lower case, and a blank for other ASCII characters but
    ``digits``, if these are to stay."""
    data = np.where((data >= 48) & (data < 58), data, FOLD[data]) if digits else FOLD[data]
    tail = data[1:]
    tail[(data[:-1] == 0xC3) & (tail >= 0x80) & (tail <= 0x9E)] |= 0x20
    return data


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts hold at most ``most`` bytes; a longer text gets its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the n+1 bounds between them."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) and the n+1 word bounds of
    the texts.  A word never crosses two texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = SPACE[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:], closes[:-1] = space[:-1], space[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] = closes[inner - 1] = True
    starts = np.flatnonzero(opens & ~space)
    return starts, np.flatnonzero(closes & ~space) + 1, np.searchsorted(starts, bounds)


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    made = []
    for factor in (BASE, inverse):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        made.append(np.cumprod(powers))
    return made[0], made[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 (at least) of the hash's base and of its inverse, modulo 2**64."""
    return _powers(max(SLICE_BYTES + 1, 1 << (n - 1).bit_length()))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span of ``symbols``."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    terms = (symbols.astype(np.uint64) + np.uint64(1)) * powers(len(symbols) + 1)[0][: len(symbols)]
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the symbols from each start to its stop (exclusive)."""
    return mixed((sums[stops] - sums[starts]) * powers(len(sums))[1][starts])


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive symbols."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mixed((sums[length:] - sums[:n]) * powers(len(sums))[1][:n])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(running(data), starts, ends)


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values cut from ``data`` at the n+1 ``bounds``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
