"""Vectorised hashing of the bytes and words of whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text is processed in blocks of about so many bytes; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    have = _powers[kind]
    while len(have) < n:
        step = int(have[-1]) * (_BASE if kind == "up" else _INVERSE) % (1 << 64)
        have = np.concatenate([have, have * np.uint64(step)])
    _powers[kind] = have
    return have[:n]


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit value for each value."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: first row, byte offsets of the texts, and their bytes.

    Null texts count as empty.  The column may hold strings or binaries.
    """
    column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        yield row, ends[row:last + 1] - ends[row], data[ends[row]:ends[last]]
        row = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans' content, the same wherever it stands."""
    return (sums[ends] - sums[starts]) * _power("down", len(sums))[starts]


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and each text's first word (one entry more than texts).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power("up", len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts]
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles of ``width`` words: text number and hash, sorted by both.

    A text with fewer words has its whole sequence as one shingle, one
    without words has none.
    """
    words, first = word_hashes(offsets, data)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[text]
    whole = place + width <= counts[text]
    at = np.flatnonzero(whole)
    weights = mixed(np.arange(1, width + 1, dtype=np.uint64), 7) | np.uint64(1)
    full = np.zeros(len(at), np.uint64)
    for j in range(width):
        full += words[at + j] * weights[j]
    short = np.flatnonzero((counts > 0) & (counts < width))
    rest = np.zeros(len(short), np.uint64)
    for k, t in enumerate(short):
        n = counts[t]
        rest[k] = (words[first[t]:first[t + 1]] * weights[:n]).sum() + np.uint64(n)
    texts = np.concatenate([text[at], short])
    hashes = np.concatenate([mixed(full, 1), mixed(rest, 2)])
    order = np.lexsort([hashes, texts])
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[new], hashes[new]
