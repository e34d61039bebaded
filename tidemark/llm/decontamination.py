"""Benchmark passages in documents, with up to a few per cent of edits.

A test item with an error budget of e is split into e + 1 pieces.  Any
occurrence within the budget holds at least one piece unchanged, so exact
hits of the pieces find all candidates.  Myers' bit-parallel algorithm then
measures the edit distance between the item and the text around the hit.
Items are searched with a space on either side, so they match whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.folding import folded, pieces, rows

#: Edits allowed, as a share of the item's length.
ERROR_RATE = 0.05
#: A piece is at least so long, which keeps chance hits rare; short items get fewer errors.
PIECE_LENGTH = 12
#: Test items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000


def error_budget(length: int, rate: float = ERROR_RATE) -> int:
    return max(0, min(int(length * rate), length // PIECE_LENGTH - 1))


def edit_distance_within(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = {}
    for k, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << k
    up, down, score = full, 0, size
    best, end = size, 0
    for at, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
        right, left = right << 1 & full, left << 1 & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        if score < best:
            best, end = score, at
    return best, end


class _Searcher:
    """Finds the items of one pass in folded texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items = [(item, f" {text} ", error_budget(len(text), rate)) for item, text in items]
        self.index = ahocorasick.Automaton()
        for k, (_, text, errors) in enumerate(self.items):
            for offset, piece in pieces(text, errors + 1):
                self.index.add_word(piece, [*self.index.get(piece, []), (k, offset + len(piece) - 1)])
        self.index.make_automaton()

    def leaks(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item id, errors and number of words up to the end of its best occurrence, for each item in ``text``."""
        text = f" {text} "
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, hits in self.index.iter(text):
            for k, offset in hits:
                _, item, errors = self.items[k]
                # One look serves all hits that put the item's start in one stretch of the text.
                stretch = (end - offset) // (errors + 1)
                if (k, stretch) in tried or best.get(k, (1,))[0] == 0:
                    continue
                tried.add((k, stretch))
                start = stretch * (errors + 1)
                low = max(0, start - errors)
                window = text[low:start + len(item) + 3 * errors]
                found = window.find(item)
                distance, stop = (0, found + len(item)) if found >= 0 else edit_distance_within(item, window)
                if distance <= errors and distance < best.get(k, (errors + 1,))[0]:
                    best[k] = distance, low + stop
        for k, (distance, stop) in best.items():
            # Words that start before the end; the last character may be the space after the passage.
            yield self.items[k][0], distance, text.count(" ", 0, stop - 1)


def leaked_passages(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """Every test item found in a document: ``doc_id``, ``item_id``, ``errors`` and ``n_words_before``.

    Texts and items are compared as lower-case words, so punctuation and
    line breaks don't matter.  An item found several times in a document
    counts once, with its fewest errors.  ``n_words_before`` is the number
    of words in the document up to the end of the passage.  Null and blank
    texts hold nothing, and blank items are never found.  Repeated rows are
    searched alike.  The test items are held in memory ``ITEMS_PER_PASS``
    at a time, with one pass over the documents for each such part.
    """
    return _leaks(docs, benchmark, rate).drop("text_hash")


_LEAK = "doc_id long, text_hash long, item_id long, errors int, n_words_before long"


def _leaks(docs: DataFrame, benchmark: DataFrame, rate: float) -> DataFrame:
    """``leaked_passages`` with a hash of the text, which keeps apart documents that share an id."""
    spark = docs.sparkSession
    parts = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = spark.createDataFrame([], _LEAK)
    for k in range(parts):
        asked = [(row.item_id, folded(row.text)) for row in
                 benchmark.where(part == k).select("item_id", "text").distinct().collect()]
        asked = [row for row in asked if row[1]]
        if asked:
            found = found.unionByName(_search(docs, asked, rate))
    return found


def _search(docs: DataFrame, items: list[tuple[int, str]], rate: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _Searcher(shared.value, rate)
        for batch in batches:
            out = []
            for part in rows(batch):
                for doc, digest, text in zip(*[part.column(k).to_pylist() for k in range(3)]):
                    out += [(doc, digest, *leak) for leak in searcher.leaks(folded(text))]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                ["doc_id", "text_hash", "item_id", "errors", "n_words_before"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(search, _LEAK)


def uncontaminated(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """The rows of ``docs`` in which no test item was found, with their columns unchanged.

    Rows with a null or blank text stay, and repeated rows share their fate.
    """
    leaked = _leaks(docs, benchmark, rate).select(
        F.col("doc_id").alias("_leaked"), F.col("text_hash").alias("_leaked_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(leaked["_leaked"]) & (F.xxhash64(docs["text"]) == leaked["_leaked_hash"])
    return docs.join(leaked, same, "left_anti")
