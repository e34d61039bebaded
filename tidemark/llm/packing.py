"""Tokenised documents packed into sequences of fixed capacity.

Only the number of pieces of each length matters for the plan, so it is made
from one table with a row per length.  Combinations of two, three or four
lengths that fill a sequence exactly are used up first; what is left is
placed best-fit.  Spark then gives every piece its place from its rank among
the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.folding import blocks
from tidemark.llm.storage import Scratch

CAPACITY = 2048
#: Words whose ids are remembered, for each Python worker.
REMEMBERED = 1_500_000
#: Stands between words that are tokenised together; it is always a token of its own.
_BETWEEN = "\x01"


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins words across white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.between,) = self._encode([_BETWEEN])[0]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenise(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of single words; many are tokenised as one text."""
        found = {}
        odd = [part for part in parts if _BETWEEN in part]
        for part, ids in zip(odd, self._encode(odd)):
            found[part] = np.array(ids, "<u4").tobytes()
        plain = [part for part in parts if _BETWEEN not in part]
        for at in range(0, len(plain), 2000):
            some = plain[at:at + 2000]
            ids = np.array(self._encode([f" {_BETWEEN} ".join([*some, ""])])[0], "<u4")
            ends, data, start = (4 * np.flatnonzero(ids == self.between)).tolist(), ids.tobytes(), 0
            for part, end in zip(some, ends, strict=True):
                found[part] = data[start:end]
                start = end + 4
        return found

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """``word`` as the tokenizer sees it: ASCII in lower case, a final stop or comma by itself."""
        if not word or not word.isascii() or "<|" in word:
            return (word,)
        word = word.lower()
        return (word[:-1], word[-1]) if word[-1] in ".," and word[-2:-1].isalnum() else (word,)

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        each = [self.known.get(word) for word in words]
        new = {k: self._parts(words[k]) for k, ids in enumerate(each) if ids is None}
        if new:
            found = self._tokenise(list({part for parts in new.values() for part in parts}))
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for k, parts in new.items():
                each[k] = self.known[words[k]] = b"".join([found[part] for part in parts])
        return each

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one entry more than texts)."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        each = self._words(coded.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(each), "<u4")
        sizes = np.array([len(ids) for ids in each], np.int64) // 4
        begins = np.cumsum(sizes) - sizes
        order = coded.indices.to_numpy() if len(coded) else np.zeros(0, np.int64)
        lengths = sizes[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(begins[order] - ends[:-1], lengths)
        places = words.offsets.to_numpy().astype(np.int64)
        return flat[at], ends[places - places[0]]


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and a final id 0, cut into pieces of at most ``capacity``.

    ``part`` is the task that made the piece, and ``rank`` counts the pieces
    of the same length that the task made before it.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(SparkFiles.get(name))
        part_id, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in blocks(batch, 1):
                ids, ends = words.ids(part.column(1).fill_null(""))
                out = []
                for doc, a, b in zip(part.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    total = b - a + 1
                    for piece, start in enumerate(range(0, total, capacity)):
                        length = min(capacity, total - start)
                        crc = zlib.crc32(ids[a + start:min(b, a + start + length)].tobytes())
                        if start + length == total:
                            crc = zlib.crc32(bytes(4), crc)
                        out.append((doc, piece, start, length, crc, part_id, ranks[length]))
                        ranks[length] += 1
                columns = list(zip(*out)) or [[]] * 7
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long")


def _complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the largest first."""
    there = counts[:gap + 1] > 0
    if there[gap]:
        return (gap,)
    pairs = np.flatnonzero(there & there[::-1])
    pairs = [x for x in pairs[::-1].tolist() if 2 * x != gap or counts[x] > 1]
    if pairs:
        return pairs[0], gap - pairs[0]
    for largest in np.flatnonzero(there)[::-1].tolist():
        rest = gap - largest
        if 3 * largest < gap:
            break
        short = there[:rest + 1]
        for x in np.flatnonzero(short & short[::-1])[::-1].tolist():
            if all(counts[k] >= n for k, n in Counter((largest, x, rest - x)).items()):
                return largest, x, rest - x
    return None


def packing_plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences hold each.

    Every step uses up a length or a class of equal gaps, so the plan has no
    more rows than a small multiple of ``capacity``, whatever the counts.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            rest = _complement(counts, capacity - length)
            counts[length] += 1
            if rest is None:
                break
            used = Counter((length, *rest))
            times = min(int(counts[k]) // n for k, n in used.items())
            for k, n in used.items():
                counts[k] -= n * times
            plan.append(((length, *rest), times))
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity - 1, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, left)
                row, n = (length,) * each, left // each
                left -= each * n
                gaps.setdefault(capacity - each * length, []).append((row, n))
                continue
            row, n = gaps[gap].pop()
            each = min(gap // length, left)
            used = min(n, left // each)
            left -= used * each
            if n > used:
                gaps[gap].append((row, n - used))
            if not gaps[gap]:
                del gaps[gap]
            gaps.setdefault(gap - each * length, []).append(((*row, *(length,) * each), used))
    return plan + [row for rows_ in gaps.values() for row in rows_]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray]:
    """For runs of equal pieces: length and first rank in one sorted key; first sequence and offset."""
    used: Counter = Counter()
    keys, values, sequence = [], [], 0
    for row, times in plan:
        offset = 0
        for length in row:
            keys.append(length << 44 | used[length])
            values.append((sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    return np.array(keys, np.int64)[order], np.array(values, np.int64).reshape(-1, 2)[order]


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their place in sequences of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (without gaps from 0 in each sequence).
    ``tokenizer`` is the path of a tokenizer file on the driver.  A null or
    empty text is the single id 0.  Repeated rows are packed like others.
    """
    pieces = Scratch(docs.sparkSession, "packing").keep(tokenised_pieces(docs, tokenizer, capacity), "pieces")
    made = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    lengths = {row.length: row.n for row in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(_places(packing_plan(lengths, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = made.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shared.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            wanted = length << 44 | rank
            at = np.searchsorted(keys, wanted, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")],
                 pa.array(values[at, 0] + wanted - keys[at]), pa.array(values[at, 1])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
