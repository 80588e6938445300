"""Words and word hashes of whole Arrow string columns, worked out on their UTF-8 bytes with numpy.

A column is cut at document boundaries into chunks of about `CHUNK_BYTES` of text, so the arrays stay
small whatever the batch holds; one longer text makes a longer chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 15

_rng = np.random.default_rng(20240215)
_BYTE_HASH = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words that end at white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x80:] = True
ALPHANUMERIC[0x30:0x3A] = True
ALPHANUMERIC[0x41:0x5B] = True
ALPHANUMERIC[0x61:0x7B] = True


@dataclass
class Words:
    """The words of consecutive texts `first` to `first + len(bounds) - 2` of a column.

    Text i has the words `bounds[i]` to `bounds[i + 1]`; word j spans the bytes `starts[j]` to
    `ends[j]` of `data` and hashes to `hashes[j]`.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data, ends


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `size` bytes each."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_TEXTS, len(offsets) - 1)
        yield first, last
        first = last


def polynomial(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums and inverse powers: bytes a to b hash to `(sums[b] - sums[a]) * inverse[a]`."""
    size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length()) + 1
    powers, inverse = _powers(size)
    table = _BYTE_HASH[_LOWER] if lower else _BYTE_HASH
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * powers[:len(data)], dtype=np.uint64, out=sums[1:])
    return sums, inverse


def column_words(column: pa.Array, letters: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """Words (longest runs of bytes in `letters`) of every text; `lower` hashes A-Z as a-z."""
    data, offsets = column_bytes(column)
    for first, last in chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        local = offsets[first:last + 1] - offsets[first]
        if len(part) == 0:
            none = np.empty(0, np.int64)
            yield Words(first, part, local, none, none, np.empty(0, np.uint64), np.zeros(last - first + 1, np.int64))
            continue
        inside = letters[part]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = local[(local > 0) & (local < len(part))]
        begins[cuts] |= inside[cuts]
        closes[cuts - 1] |= inside[cuts - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        sums, inverse = polynomial(part, lower)
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(first, part, local, starts, ends, hashes, np.searchsorted(starts, local))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of `size` words per text, and their bounds by text.

    A shingle is a 48-bit hash. A text with fewer words has one shingle of all of them, a text
    without words none.
    """
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    texts = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    if n >= size:
        hashes = np.zeros(n - size + 1, dtype=np.uint64)
        for i in range(size):
            hashes = hashes * np.uint64(_BASE) + words.hashes[i:n - size + 1 + i]
        whole = texts[:n - size + 1] == texts[size - 1:]
        keys = (texts[:n - size + 1][whole] << np.uint64(48)) | (mix(hashes[whole]) >> np.uint64(16))
    else:
        keys = np.empty(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        single = np.empty(len(short), dtype=np.uint64)
        for k, text in enumerate(short):
            value = int(counts[text])
            for word in words.hashes[words.bounds[text]:words.bounds[text + 1]]:
                value = (value * _BASE + int(word)) % 2**64
            single[k] = value
        keys = np.concatenate([keys, (short.astype(np.uint64) << np.uint64(48)) | (mix(single) >> np.uint64(16))])
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64(2**48 - 1), bounds
