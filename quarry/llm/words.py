"""Words of whole texts as NumPy arrays, computed inside Arrow-batched tasks.

Texts stay bytes: a word is a maximal run of word bytes, and every word gets a
64-bit hash that reads eight bytes at a time.  Words of up to eight bytes that
have equal lengths never collide.  Texts are handled in slices of a few
megabytes, so a task's memory does not depend on the number of rows in a batch;
one very long text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S32 = np.uint64(32)
_BYTES_KEPT = np.array([0] + [(1 << (8 * n)) - 1 for n in range(1, 9)], dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that are set for bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but ASCII white space (space, tab, line feed to carriage return).
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits, lower-case ASCII letters and every non-ASCII character.
LETTERS_DIGITS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray, value) -> np.ndarray:
    """Fold ``value`` into the running 64-bit hashes ``h``."""
    h = (h ^ value) * _K1
    h ^= h >> _S32
    h *= _K2
    h ^= h >> _S32
    return h


class Words(NamedTuple):
    """Words of a slice of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_spans(self.data, self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets where each begins; NULL counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(low, high)`` of about ``limit`` bytes of text each."""
    if len(texts) == 0:
        return
    _, at = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + limit, side="right")) - 1)
        yield low, min(high, len(texts))
        low = high


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Find every run of ``word_bytes`` in every text; ``lower`` maps A-Z to a-z first."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    h = mix(np.zeros(len(starts), dtype=np.uint64), left.astype(np.uint64))
    h = mix(h, eight[starts] & _BYTES_KEPT[np.minimum(left, 8)])
    more, step = np.flatnonzero(left > 8), 8
    while len(more):
        h[more] = mix(h[more], eight[starts[more] + step] & _BYTES_KEPT[np.minimum(left[more] - step, 8)])
        step += 8
        more = more[left[more] > step]
    return h


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word hashes, by start; across text ends too."""
    count = max(0, len(words) - length + 1)
    h = np.full(count, _K2, dtype=np.uint64)
    for k in range(length):
        h = mix(h, words[k : k + count])
    return h


def text_of(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The text that each word index in ``rows`` belongs to."""
    return np.searchsorted(first, rows, side="right") - 1


def covered(count: int, starts: np.ndarray, lengths) -> np.ndarray:
    """Flags of the ``count`` words that lie in any span ``starts`` to ``starts + lengths``."""
    change = np.bincount(starts, minlength=count + 1).astype(np.int64)
    change -= np.bincount(starts + lengths, minlength=count + 1)
    return np.cumsum(change)[:count] > 0
