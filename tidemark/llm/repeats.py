"""Repeated passages: every byte inside a long string that also starts earlier.

For a suffix array, the longest previous factor of a suffix is its longest
match with a suffix that starts earlier in the corpus.  The best such match
is with the nearest smaller position before or after it in suffix order.  A
byte goes when a string of ``LENGTH`` bytes over it has such a match.

One suffix array over the whole corpus can't be spread over machines, so the
strings are dealt out by content first:

1. Each string of ``LENGTH`` bytes is represented by one place inside it,
   the one whose next ``ANCHOR`` bytes have the least hash.  Equal strings
   choose equal places.  Neighbouring strings mostly choose the same place
   and form a unit.
2. Units are brought together by the content at their place.  A unit that
   equals an earlier one is repeated as a whole.  Places with different
   units stay open.
3. Open units are cut into parts of at most ``PART`` strings, which share far
   more content than the place alone.  Parts are compared like units.  Most
   then stand alone or repeat as a whole.  Where a passage begins or ends,
   about one part of each document stays open.
4. Open parts are sorted into small suffix arrays, whose longest previous
   factors settle each string.
5. Very many different parts with the same shared content would fill one
   array.  Their few strings are compared one by one instead, by two hashes
   and without their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.folding import blocks
from tidemark.llm.storage import Scratch
from tidemark.llm.textblocks import mixed, prefix_hashes, span_hashes, text_blocks

LENGTH = 100
ANCHOR = 24
#: Most strings in a part of a unit.
PART = 13
#: Parts that share a suffix array.
PARTS_PER_ARRAY = 4000
#: From so many different parts with the same shared content on, their strings are compared one by one.
CROWDED = 2000

_PLACE = np.uint64((1 << 28) - 1)


def _units(offsets: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: text, first start, count and two hashes."""
    empty = {name: np.zeros(0, np.int64) for name in ("text", "at", "n", "anchor", "unit")}
    if len(data) < LENGTH:
        return empty
    sums = prefix_hashes(data)
    grams = np.arange(len(data) - ANCHOR + 1)
    least = (mixed(span_hashes(sums, grams, grams + ANCHOR)) & ~_PLACE) | grams.astype(np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LENGTH + 1, 0))
    if not len(text):
        return empty
    begins = np.cumsum(np.maximum(sizes - LENGTH + 1, 0)) - np.maximum(sizes - LENGTH + 1, 0)
    starts = np.arange(len(text)) - begins[text] + offsets[text]
    place = (least[starts] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    n = np.diff(np.append(first, len(text)))
    at, place, text = starts[first], place[first], text[first]
    return {"text": text, "at": at - offsets[text], "n": n,
            "anchor": mixed(span_hashes(sums, place, place + ANCHOR), 5).view(np.int64),
            "unit": mixed(span_hashes(sums, at, at + n - 1 + LENGTH), 6).view(np.int64)}


_UNIT = "anchor long, unit long, doc long, digest long, at int, n int, settled boolean"


def _marked(anchor: np.ndarray, unit: np.ndarray, doc: np.ndarray, digest: np.ndarray,
            at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Units as rows, sorted; all but the first of equal ones are settled."""
    order = np.lexsort([at, digest, doc, unit, anchor])
    anchor, unit, doc, digest, at, n = (c[order] for c in (anchor, unit, doc, digest, at, n))
    later = np.zeros(len(order), bool)
    same = (anchor[1:] == anchor[:-1]) & (unit[1:] == unit[:-1])
    twin = (doc[1:] == doc[:-1]) & (digest[1:] == digest[:-1]) & (at[1:] == at[:-1])
    later[1:] = same & ~twin
    for k in np.flatnonzero(same & twin) + 1:  # a repeated row has the fate of the row before it
        later[k] = later[k - 1]
    spread = mixed(doc.view(np.uint64) + at.astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(later, spread, anchor)), pa.array(unit), pa.array(doc), pa.array(digest),
         pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(later)],
        ["anchor", "unit", "doc", "digest", "at", "n", "settled"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All units of each batch; those that repeat within the batch are settled at once.

    So a passage in very many documents costs each batch one unsettled row.
    """
    for batch in batches:
        found = []
        for row, offsets, data in text_blocks(batch.column(2)):
            units = _units(offsets, data)
            units["text"] = units["text"] + row
            found.append(units)
        all_ = {k: np.concatenate([u[k] for u in found]) for k in found[0]} if found else None
        if all_ is None or not len(all_["at"]):
            continue
        doc, digest = batch.column(0).to_numpy()[all_["text"]], batch.column(1).to_numpy()[all_["text"]]
        yield _marked(all_["anchor"], all_["unit"], doc, digest, all_["at"], all_["n"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open units cut into parts by how far before the place their strings start.

    Equal strings start equally far before it, so they fall into equal parts.
    A part's ``anchor`` is the content that all strings of such a part share.
    """
    for batch in batches:
        for block in blocks(batch, 2):
            texts, units = block.column(2).to_pylist(), block.column(3)
            row = pc.list_parent_indices(units).to_numpy()
            at, n = (pc.struct_field(units.flatten(), c).to_numpy().astype(np.int64) for c in ("at", "n"))
            if not len(row):
                continue
            sizes = np.array([len(t) for t in texts])
            offsets = np.cumsum(sizes) - sizes
            data = np.frombuffer(b"".join(texts), np.uint8)
            sums = prefix_hashes(data)
            grams = np.arange(len(data) - ANCHOR + 1)
            hashes = mixed(span_hashes(sums, grams, grams + ANCHOR)) & ~_PLACE
            # The place is the least of the grams that all strings of the unit hold.
            place = np.array([first + int(hashes[first:last].argmin()) for first, last in zip(
                (offsets[row] + at + n - 1).tolist(), (offsets[row] + at + LENGTH - ANCHOR + 1).tolist())])
            most = place - offsets[row] - at  # bytes between the first string's start and the place
            least = most - n + 1
            count = most // PART - least // PART + 1
            unit = np.repeat(np.arange(len(row)), count)
            step = least[unit] // PART + np.arange(len(unit)) - np.repeat(np.cumsum(count) - count, count)
            row, place = row[unit], place[unit]
            low, high = step * PART, np.minimum(step * PART + PART - 1, LENGTH - ANCHOR)
            shared = mixed(span_hashes(sums, place - low, place + LENGTH - high) + step.astype(np.uint64), 7)
            low, high = np.maximum(low, least[unit]), np.minimum(high, most[unit])
            whole = mixed(span_hashes(sums, place - high, place - low + LENGTH), 8)
            yield _marked(shared.view(np.int64), whole.view(np.int64), block.column(0).to_numpy()[row],
                          block.column(1).to_numpy()[row], place - high - offsets[row], high - low + 1)


def _open_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open unit."""
    for batch in batches:
        out = [(unit["anchor"], doc, digest, unit["at"], data[unit["at"]:unit["at"] + unit["n"] - 1 + LENGTH])
               for doc, digest, data, units in zip(*[batch.column(k).to_pylist() for k in range(4)]) for unit in units]
        columns = list(zip(*out)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "doc", "digest", "at", "data"])


_STRING = "high long, low long, doc long, digest long, at int, n int, settled boolean"


def _crowded_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of units at crowded places, by two hashes; those that repeat within a block are settled at once.

    So a string in very many documents costs each block one unsettled row.
    Neighbouring settled strings are given as one run.
    """
    for batch in batches:
        for part in blocks(batch, 2):
            keys, places = [], []
            for doc, digest, data, units in zip(*[part.column(k).to_pylist() for k in range(4)]):
                for unit in units:
                    for at in range(unit["at"], unit["at"] + unit["n"]):
                        keys.append(hashlib.blake2b(data[at:at + LENGTH], digest_size=16).digest())
                        places.append((doc, digest, at))
            if not places:
                continue
            # A repeated row brings its strings again.
            places, once = np.unique(np.array(places, np.int64), axis=0, return_index=True)
            keys = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)[once]
            order = np.lexsort([np.arange(len(keys)), keys[:, 1], keys[:, 0]])
            later = np.zeros(len(keys), bool)
            later[order[1:]] = (keys[order[1:]] == keys[order[:-1]]).all(axis=1)
            joined = np.zeros(len(keys), bool)
            joined[1:] = later[1:] & later[:-1] & (places[1:] - places[:-1] == (0, 0, 1)).all(axis=1)
            first = np.flatnonzero(~joined)
            n = np.diff(np.append(first, len(keys)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first, 0]), pa.array(keys[first, 1]), pa.array(places[first, 0]), pa.array(places[first, 1]),
                 pa.array(places[first, 2].astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(later[first])],
                ["high", "low", "doc", "digest", "at", "n", "settled"])


def longest_previous_factors(suffixes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each position, its longest match with a smaller position.

    ``suffixes`` holds the positions 0 to n - 1 in suffix order, and
    ``common[k]`` is how many bytes the suffixes k - 1 and k of that order
    share.  Each position meets its nearest smaller one on either side.
    """
    longest = np.zeros(len(suffixes), np.int64)
    waiting: list[tuple[int, int]] = []
    for position, shared in zip([*suffixes.tolist(), -1], [*common.tolist(), 0]):
        while waiting and waiting[-1][0] > position:
            last, before = waiting.pop()
            longest[last] = max(before, shared)
            shared = min(before, shared)
        waiting.append((position, shared))
    return longest


def _settle(table: pa.Table) -> pa.Table:
    """The strings of some units that also start earlier, as runs of starts."""
    table = table.sort_by([("doc", "ascending"), ("digest", "ascending"), ("at", "ascending")])
    doc, digest, at = (table.column(c).to_numpy() for c in ("doc", "digest", "at"))
    once = np.ones(len(doc), bool)  # a repeated row brings its units again
    once[1:] = (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1]) | (at[1:] != at[:-1])
    doc, digest, at = doc[once], digest[once], at[once]
    texts = table.column("data").filter(pa.array(once)).to_pylist()
    sizes = np.array([len(t) for t in texts])
    n = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    data = np.frombuffer(b"".join(texts), np.uint8)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[(np.cumsum(sizes) - sizes)[row] + start]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel(), kind="stable")
    differ = strings[order[1:]] != strings[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    repeated = longest_previous_factors(order, np.concatenate([[0], common])) >= LENGTH
    return pa.table({"doc": doc[row[repeated]], "digest": digest[row[repeated]],
                     "at": (at[row] + start)[repeated].astype(np.int32),
                     "n": np.ones(int(repeated.sum()), np.int32)})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, given the starts of its repeated strings."""
    for batch in batches:
        out = []
        for doc, data, runs in zip(*[batch.column(k).to_pylist() for k in range(3)]):
            data, kept, end, removed, spans, cut = data or b"", [], 0, 0, 0, -1
            for run in sorted(runs or [], key=lambda r: r["at"]):
                start, stop = run["at"], run["at"] + run["n"] - 1 + LENGTH
                if start > cut:
                    spans += 1
                    kept.append(data[end:start])
                    cut = end = start
                if stop > end:
                    removed += stop - end
                    cut = end = stop
            kept = b"".join([*kept, data[end:]])
            out.append((doc, len(data), removed, spans, kept))
        columns = list(zip(*out)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Every row of ``docs`` without the bytes of strings that start earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the remaining UTF-8 bytes.  A string is
    ``LENGTH`` bytes of one text.  It starts earlier in a document with a
    smaller id, or further left in the same one; removed text counts as
    well.  A missing id is the smallest.  Of two texts with one id, the one
    with the smaller hash comes first.  Fully equal rows count as one
    document and get the same result.  A null text is empty.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64("text").alias("digest"), F.encode("text", "UTF-8").alias("data"))
    texts = rows.select("doc", "digest", "data")
    place = F.struct("doc", "digest", "at")

    def compared(units: DataFrame) -> DataFrame:
        """Units that repeat an earlier one, and open ones: those that share their anchor with different units."""
        return units.repartition("anchor") \
            .withColumn("first", F.min(place).over(Window.partitionBy("anchor", "unit"))) \
            .withColumn("repeated", F.col("settled") | (F.col("first") < place)) \
            .withColumn("crowd", F.sum(F.when(F.col("repeated"), 0).otherwise(1)).over(Window.partitionBy("anchor"))) \
            .where("repeated or crowd > 1") \
            .select("anchor", "doc", "digest", "at", "n", "repeated", (F.col("crowd") >= crowded).alias("crowded"))

    def opened(marks: DataFrame) -> DataFrame:
        units = marks.where("not repeated").groupBy("doc", "digest").agg(
            F.collect_set(F.struct("anchor", "at", "n")).alias("units"))
        return texts.join(units, ["doc", "digest"]).select("doc", "digest", "data", "units")

    marks = scratch.keep(compared(texts.mapInArrow(_cut, _UNIT)), "marks")
    parts = scratch.keep(compared(opened(marks).mapInArrow(_parts, _UNIT)), "parts")
    arrays = max(1, parts.where("not repeated and not crowded").count() // PARTS_PER_ARRAY)
    settled = opened(parts.where("not crowded")) \
        .mapInArrow(_open_units, "anchor long, doc long, digest long, at int, data binary") \
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(arrays)).alias("array")) \
        .applyInArrow(_settle, "doc long, digest long, at int, n int")
    if not parts.where("not repeated and crowded").isEmpty():
        strings = scratch.keep(opened(parts.where("crowded")).mapInArrow(_crowded_strings, _STRING), "strings")
        # Settled strings have an earlier equal one in their block, which stands for them here.
        firsts = strings.where("not settled").groupBy("high", "low").agg(F.min(place).alias("first"))
        later = strings.where("not settled").join(firsts, ["high", "low"]).where(F.col("first") < place)
        settled = settled.unionByName(strings.where("settled").select("doc", "digest", "at", "n")) \
            .unionByName(later.select("doc", "digest", "at", "n"))
    runs = marks.unionByName(parts).where("repeated").select("doc", "digest", "at", "n").unionByName(settled) \
        .groupBy("doc", "digest").agg(F.collect_set(F.struct("at", "n")).alias("runs"))
    return rows.join(runs, ["doc", "digest"], "left").select("doc_id", "data", "runs").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
