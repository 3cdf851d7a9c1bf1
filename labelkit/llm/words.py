"""Hash the words and word shingles of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; longer texts are a chunk of their own.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs have unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hasher(values: np.ndarray) -> Callable[..., np.ndarray]:
    """A function that hashes runs of ``values`` (one random number for each byte), given their
    first places and ends. Equal runs have equal hashes wherever they stand."""
    up, down = _powers(max(CHUNK, 1 << int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return lambda first, end: mix((total[end] - total[first]) * down[first])


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into chunks: the first row, the bytes, and the rows' offsets
    in them, one more than there are rows. Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes and ends of all words (between ASCII white space), and each row's first word,
    with the number of words at the end."""
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    starts = np.flatnonzero(inside & ~(before & ~edge[:-1]))
    ends = np.flatnonzero(inside & ~(after & ~edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (between ASCII white space, A-Z taken as a-z), and each row's
    first word, with the number of words at the end."""
    starts, ends, first = word_places(data, offsets)
    return run_hasher(_BYTE[data])(starts, ends), first


def hash_shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words of a row (of all its words if it has fewer), and each
    row's first shingle, with the number of shingles at the end. Repeats stay."""
    have = np.diff(first)
    made = np.where(have >= n, have - n + 1, np.minimum(have, 1))
    start = np.r_[0, np.cumsum(made)]
    at = np.repeat(first[:-1] - start[:-1], made) + np.arange(start[-1])
    end = np.repeat(first[1:], made)
    out = np.zeros(len(at), np.uint64)
    for _ in range(n):
        there = at < end
        out[there] = mix(out[there] * np.uint64(3) + words[at[there]])
        at = at + 1
    return out, start


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in chunks(texts):
        found, start = hash_shingles(*hash_words(data, offsets), n)
        for a, b in zip(start, start[1:]):
            yield np.unique(found[a:b])
