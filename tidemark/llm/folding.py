"""Texts reduced to lower-case words, for searches that ignore punctuation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def folded_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z as a-z; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def folded(text: str | None) -> str:
    """The words joined by single spaces, one character for each UTF-8 byte."""
    return b" ".join(folded_words(text)).decode("latin-1")


def pieces(phrase: str, count: int) -> Iterator[tuple[int, str]]:
    """``phrase`` cut into ``count`` parts of nearly equal length: offset and part.

    With one part more than the errors allowed, at least one part of any
    match is free of errors.
    """
    size = len(phrase)
    cuts = [size * k // count for k in range(count + 1)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield a, phrase[a:b]


def blocks(batch: pa.RecordBatch, column: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``size`` bytes of text each, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] - lengths[at] + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def rows(batch: pa.RecordBatch, size: int = 256) -> Iterator[pa.RecordBatch]:
    """Small slices of a batch, so that few texts are decoded at a time."""
    for at in range(0, batch.num_rows, size):
        yield batch.slice(at, size)
