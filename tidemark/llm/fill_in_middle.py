"""Documents rearranged so that a model learns to fill in their middle.

A text is cut in two places, and its middle moves to the end.  The cuts are
given in units: characters, words or lines.  To find them in a long text,
its bytes are divided into fixed blocks, and a Fenwick tree keeps how many
units and characters each block starts.  One descent of the tree finds the
block of a cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.folding import blocks

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

BLOCK = 4096


def _characters(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _words(data: np.ndarray) -> np.ndarray:
    space = np.isin(data, (9, 10, 11, 12, 13, 32))
    starts = ~space
    starts[1:] &= space[:-1]
    starts[:1] = True
    return starts


def _lines(data: np.ndarray) -> np.ndarray:
    starts = np.zeros(len(data), bool)
    starts[:1] = True
    starts[1:] = data[:-1] == 10
    return starts


#: Where the units of a UTF-8 text start.  A word takes the white space after it along.
UNITS = {"characters": _characters, "words": _words, "lines": _lines}


class CutFinder:
    """Byte and character positions of any unit of one text."""

    def __init__(self, data: np.ndarray, units: str = "characters"):
        self.data = data
        self.starts = UNITS[units](data)
        chars = self.starts if units == "characters" else _characters(data)
        self.chars = chars
        edges = np.arange(0, len(data), BLOCK)
        counts = np.zeros((len(edges) + 1, 2), np.int64)
        if len(edges):
            counts[1:, 0] = np.add.reduceat(self.starts, edges, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(chars, edges, dtype=np.int64)
        self.total, self.total_chars = (int(n) for n in counts.sum(0))
        # Entry i of a Fenwick tree sums the blocks from i minus its lowest set bit to i.
        sums = np.cumsum(counts, 0)
        at = np.arange(len(sums))
        self.tree = (sums - sums[at & (at - 1)]).tolist()

    def start_of(self, unit: int) -> tuple[int, int]:
        """Bytes and characters before unit number ``unit``; those of the whole text for the one after the last."""
        if unit >= self.total:
            return len(self.data), self.total_chars
        block, chars = 0, 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] <= unit:
                block += step
                unit -= self.tree[block][0]
                chars += self.tree[block][1]
            step >>= 1
        first = block * BLOCK
        place = int(np.flatnonzero(self.starts[first:first + BLOCK])[unit])
        return first + place, chars + int(np.count_nonzero(self.chars[first:first + place]))


def _numbers(seed: int, doc: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12)]


def rearranged(text: bytes, numbers: list[int], units: str, plain: int, suffix_first: int) -> tuple:
    """Unit count, form, characters of prefix and middle, and the new text of one document."""
    cuts = CutFinder(np.frombuffer(text, np.uint8), units)
    n = cuts.total
    if not n or numbers[2] % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    (a, a_chars), (b, b_chars) = (cuts.start_of(u) for u in sorted(k % (n + 1) for k in numbers[:2]))
    first, middle, last = text[:a], text[a:b], text[b:]
    if numbers[3] % 100 < suffix_first:
        form, out = "spm", [SUFFIX, last, PREFIX, first, MIDDLE, middle]
    else:
        form, out = "psm", [PREFIX, first, SUFFIX, last, MIDDLE, middle]
    return n, form, a_chars, b_chars - a_chars, b"".join(out)


_COLUMNS = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
            "middle_chars": pa.int64(), "output": pa.string()}


def fill_in_middle(docs: DataFrame, units: str = "characters", plain: int = 10, suffix_first: int = 20,
                   seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with its text rearranged in ``output``.

    ``n`` is the number of units.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) for ``suffix_first`` percent of
    the rearranged texts, or ``plain``.  Plain texts stay as they are and have
    no ``prefix_chars`` and ``middle_chars``: ``plain`` percent of all, empty
    ones, and those that already hold one of the markers.

    Cuts and form depend on ``doc_id`` and ``seed`` alone, so repeated rows
    get the same result.  A null text counts as empty, and a null id as one id.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, 1):
                ids = part.column(0).to_pylist()
                texts = part.column(1).cast(pa.binary()).to_pylist()
                out = [(doc, *rearranged(text or b"", _numbers(seed, doc), units, plain, suffix_first))
                       for doc, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary()).cast(t) if name == "output" else pa.array(c, t)
                     for c, (name, t) in zip(zip(*out), _COLUMNS.items())], list(_COLUMNS))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged text and its form."""
    parts = F.split(output, "<[PSM]>")
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
