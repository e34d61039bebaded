"""Near-duplicate documents: an exact Jaccard join over a token-group matrix.

Documents with equal shingle sets form one class.  The classes are joined
in four steps:

1. Each class's shingles are dealt into segments by their hash, more of them
   than two classes above the threshold can differ in.  Such classes
   therefore have some segments in common, and a class that shares fewer
   with all others is done.
2. Classes with common segments are put into groups of similar members.  The
   members of each group are compared, and each group with the next one of
   its family.  That connects most copies of a text, however many there are.
3. The matrix of segments and groups names the pairs of groups that can
   still connect something: those with as many common segments as two similar
   members need, unless all their members are connected already.
4. For every pair, the shingles of each member are held against the union of
   the other group's shingles.  Only where that bound allows a link is the
   group opened and the member compared with the others exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.folding import blocks
from tidemark.llm.storage import Scratch
from tidemark.llm.textblocks import mixed, shingle_sets, text_blocks

#: Size bands are so many times as wide as the ratio of sizes that can still link.
BAND_STEPS = 2
#: A group holds about so many members at most, and so many shingles in all.
GROUP_MEMBERS = 512
GROUP_SHINGLES = 1_000_000
#: Bytes of smaller groups that are compared with a larger one in one task.
GUEST_BYTES = 4 << 20


def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each band's least set size, number of segments, and how many of these similar sets share.

    Two sets of one band, or of neighbouring ones, that link differ in at
    most ``(100 - percent) / (100 + percent)`` of their joint size.  All
    segments beyond that number are equal.  Where only equal sets can link,
    there are no segments.
    """
    starts = [1]
    while starts[-1] < 1 << 32:
        starts.append(starts[-1] * 100 ** BAND_STEPS // percent ** BAND_STEPS + 1)
    differ = [2 * (end - 1) * (100 - percent) // (100 + percent) for end in starts[1:]]
    equal = np.array([d // 3 + 2 if d else 0 for d in differ])
    return np.array(starts[:-1]), np.array(differ) + equal, equal


def _set_keys(texts: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a hash of the whole set."""
    sizes = np.bincount(texts, minlength=n)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes, 3))])
    return sizes, mixed(sums[ends[1:]] - sums[ends[:-1]], 4).view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document, the size and the hash of its shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                sizes, keys = _set_keys(*shingle_sets(offsets, data, width), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(sizes), pa.array(keys)], ["doc_id", "n", "key"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n long, key long")


def segment_hashes(texts: np.ndarray, hashes: np.ndarray, sizes: np.ndarray,
                   percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments that a set may share with a similar one: text, hash, and how many it shares at least.

    A set gives segments for its own band, and for the next one if it can
    link with a set there.  Empty segments say little.  A set leaves them
    out, unless it has so many that a similar set might share no others.
    """
    starts, counts, equal = _bands(percent)
    own = np.searchsorted(starts, np.maximum(sizes, 1), "right") - 1
    found = []
    for step in (0, 1):
        band = own + step
        used = np.where((sizes > 0) & ((step == 0) | (sizes * 100 // percent >= starts[band])), counts[band], 0)
        at = np.flatnonzero(used[texts])
        if not len(at):
            continue
        text, chosen = texts[at], hashes[at]
        segment = ((chosen >> np.uint64(32)) * used[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (segment[1:] != segment[:-1])]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(chosen, 5))])
        content = sums[np.append(new[1:], len(at))] - sums[new]
        text, segment = text[new], segment[new]
        filled = np.bincount(text, minlength=len(sizes))
        lacking = used - filled
        # The similar set may leave out empty segments that this one lists.
        need = np.maximum(equal[band] - lacking, 1)
        for sparse in np.flatnonzero((used > 0) & (lacking >= equal[band])):
            empty = np.setdiff1d(np.arange(used[sparse]), segment[text == sparse])
            text = np.append(text, np.full(len(empty), sparse))
            segment = np.append(segment, empty)
            content = np.append(content, np.zeros(len(empty), np.uint64))
        place = band[text].astype(np.uint64) << np.uint64(40) | segment.astype(np.uint64)
        found.append((text, mixed(content + mixed(place, 6), 7).view(np.int64), need[text]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate([f[k] for f in found]) for k in range(3))


def _segments(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Segments of every class: ``meet``, ``key``, ``segment`` if another class has it for certain, and ``need``.

    Where a block of texts holds a segment in several classes, these are
    certain, and only the outermost two go on to meet other blocks under
    ``meet``.  So a segment of very many documents costs each block two rows
    there.  A text has hundreds of segments, so blocks are small.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, 0)):
            parts = []
            for _, offsets, data in text_blocks(batch.column(0)):
                texts, hashes = shingle_sets(offsets, data, width)
                sizes, keys = _set_keys(texts, hashes, len(offsets) - 1)
                text, segment, need = segment_hashes(texts, hashes, sizes, percent)
                parts.append((segment, keys[text], need))
            if not parts:
                continue
            segment, key, need = (np.concatenate([p[k] for p in parts]) for k in range(3))
            order = np.lexsort([key, segment])
            segment, key, need = segment[order], key[order], need[order]
            new = np.ones(len(order), bool)
            new[1:] = (segment[1:] != segment[:-1]) | (key[1:] != key[:-1])
            segment, key, need = segment[new], key[new], need[new]
            first = np.ones(len(segment), bool)
            first[1:] = segment[1:] != segment[:-1]
            last = np.append(first[1:], True)[:len(first)]
            shared = ~(first & last)
            meet = np.where(first | last, segment, mixed((segment ^ key).view(np.uint64)).view(np.int64))
            order = np.argsort(key)  # rows of one class stay together, which compresses well
            yield pa.RecordBatch.from_arrays(
                [pa.array(meet[order]), pa.array(key[order]), pa.array(segment[order], mask=~shared[order]),
                 pa.array(need[order])], ["meet", "key", "segment", "need"])

    return docs.select("text").mapInArrow(segments, "meet long, key long, segment long, need long")


def _members(placed: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of each class with a place in a group, as packed hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                texts, hashes = shingle_sets(offsets, data, width)
                n = len(offsets) - 1
                _, keys = _set_keys(texts, hashes, n)
                ends = np.searchsorted(texts, np.arange(n + 1))
                packed = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                members = batch.column(0).slice(row, n)
                out = pa.RecordBatch.from_arrays([members, pa.array(packed, pa.binary())], ["member", "shingles"])
                # An id may stand for several texts; only the class's own counts.
                yield out.filter(pa.array(keys == members.to_numpy()))

    return placed.select("member", "text").mapInArrow(sets, "member long, shingles binary")


def _united(table: pa.Table) -> pa.Table:
    """A group as one row: the union of its members' shingles, and each member's places in it.

    The places are stored as steps from one to the next.  Similar members
    mostly step by one, so the copies of a text add little to their group.
    """
    found = dict(zip(table.column("member").to_pylist(), table.column("shingles").to_pylist()))
    sets = [np.frombuffer(found[member], np.uint64) for member in sorted(found)]
    union, places = np.unique(np.concatenate(sets), return_inverse=True)
    return pa.table({
        "group": table.column("group")[:1], "bytes": [union.nbytes + 4 * len(places)],
        "members": [np.array(sorted(found), np.int64).tobytes()],
        "sizes": [np.array([len(s) for s in sets], np.int64).tobytes()], "union": [union.tobytes()],
        "steps": [np.diff(places.astype(np.int32), prepend=np.int32(0)).tobytes()]})


@dataclass
class Group:
    """Members, their set sizes, the union of their shingles, and all members' places in it."""

    members: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Group:
        members, sizes = (np.frombuffer(row[c], np.int64) for c in ("members", "sizes"))
        steps = np.frombuffer(row["steps"], np.int32)
        return cls(members, sizes, np.frombuffer(row["union"], np.uint64), np.cumsum(steps, dtype=np.int64))


def group_links(left: Group, right: Group, percent: int) -> np.ndarray:
    """Which members of ``left`` link with which of ``right``."""
    owner = np.repeat(np.arange(len(right.sizes)), right.sizes)
    order = np.argsort(right.places, kind="stable")
    owner = owner[order]
    begins = np.searchsorted(right.places[order], np.arange(len(right.union) + 1))
    at = np.minimum(np.searchsorted(right.union, left.union), len(right.union) - 1)
    at = np.where(right.union[at] == left.union, at, -1)  # from the one union to the other
    links = np.zeros((len(left.sizes), len(right.sizes)), bool)
    for k, (end, size) in enumerate(zip(np.cumsum(left.sizes), left.sizes)):
        common = at[left.places[end - size:end]]
        common = common[common >= 0]
        if 100 * len(common) < percent * size:
            continue  # even the union of the group shares too few shingles
        lengths = begins[common + 1] - begins[common]
        starts = np.repeat(begins[common] - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(owner[starts + np.arange(len(starts))], minlength=len(right.sizes))
        links[k] = 100 * both >= percent * (size + right.sizes - both)
    return links


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric link matrix is connected with."""
    root = np.arange(len(links))
    while True:
        lower = np.where(links, root[None, :], len(links)).min(axis=1)
        new = np.minimum(root, lower)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(percent: int):
    """Links within a group, or between a group and each of its guests."""

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        host = Group.read(next(row for row in rows if row["group"] == row["host"]))
        found = []
        if rows[0]["share"] < 0:
            links = group_links(host, host, percent)
            np.fill_diagonal(links, False)
            found.append((host.members, links))
        for row in rows:
            if row["group"] != row["host"]:
                guest, cut = Group.read(row), len(host.members)
                links = np.zeros((cut + len(guest.members),) * 2, bool)
                links[:cut, cut:] = group_links(host, guest, percent)
                links[cut:, :cut] = links[:cut, cut:].T
                found.append((np.concatenate([host.members, guest.members]), links))
        ends = [(members[at], members[_roots(links)[at]])
                for members, links in found for at in [np.flatnonzero(links.any(axis=1))] if len(at)]
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([none, *[a for a, _ in ends]]),
                         "b": np.concatenate([none, *[b for _, b in ends]])})
    return compare


def _grouped(members: DataFrame, together: str) -> DataFrame:
    """``members`` with a ``group`` of bounded size among those with their ``lead``.

    Members with the same value of ``together`` share a group.
    """
    parts = members.groupBy("lead").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / GROUP_MEMBERS), F.ceil(F.sum("n") / GROUP_SHINGLES)).alias("parts"))
    return members.join(parts, "lead").withColumn(
        "group", F.xxhash64("lead", F.pmod(F.xxhash64(together), "parts"))).drop("parts")


def _with_itself(groups: DataFrame) -> DataFrame:
    """Pairs of each group that has several members with itself."""
    return groups.groupBy("group").count().where("count > 1") \
        .select(F.col("group").alias("one"), F.col("group").alias("two"))


def _compared(sets: DataFrame, groups: DataFrame, pairs: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links ``a`` and ``b`` that connect the similar members of each pair of groups.

    The smaller group of a pair is the guest of the larger one.  A large group
    with very many partners therefore travels once for every ``GUEST_BYTES``
    of them, and not with each.
    """
    pairs = scratch.keep(pairs, "pairs")
    wanted = groups.join(pairs.select(F.explode(F.array("one", "two")).alias("group")).distinct(), "group", "left_semi") \
        .select("member", "group")
    unions = scratch.keep(
        sets.join(wanted, "member").select("group", "member", "shingles").groupBy("group").applyInArrow(
            _united, "group long, members binary, sizes binary, union binary, steps binary, bytes long"), "unions")
    sized = pairs.where("one <> two")
    for side in ("one", "two"):
        sized = sized.join(unions.select(F.col("group").alias(side), F.struct("bytes", F.col("group").alias("id")).alias(f"{side}_size")), side)
    sized = sized.select(F.greatest("one_size", "two_size").alias("large"), F.least("one_size", "two_size").alias("small")) \
        .select(F.col("large.id").alias("host"), F.col("small.id").alias("guest"), F.col("small.bytes").alias("bytes"))
    shares = sized.groupBy("host").agg(F.ceil(F.sum("bytes") / GUEST_BYTES).alias("shares"))
    dealt = sized.join(shares, "host").select("host", "guest", F.pmod(F.xxhash64("guest"), "shares").alias("share"))
    alone = pairs.where("one = two").select(F.col("one").alias("host"), F.col("one").alias("guest"), F.lit(-1).cast("long").alias("share"))
    sides = scratch.keep(
        dealt.unionByName(alone).select("host", "share", F.explode(F.array("host", "guest")).alias("group")).distinct(), "sides")
    return scratch.keep(
        unions.join(sides, "group").groupBy("host", "share").applyInArrow(_compare(percent), "a long, b long"), "found")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates among all ``docs``.

    Two documents link when their sets of distinct ``width``-word shingles
    have ``100 * intersection >= percent * union``.  The result has one row
    per row of ``docs``: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id`` (smallest ``doc_id`` reachable by links, its own
    included).

    Words are runs of characters other than ASCII white space, and A-Z
    count as a-z.  A text with fewer words than ``width`` has its whole
    sequence as one shingle.  Null, empty and blank texts link with
    nothing.  Repeated rows share a component.  A set that occurs only in
    rows without ``doc_id`` links with equal sets alone, and its component
    is null.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.keep(_sketches(docs, width), "sketches")

    meeting = Window.partitionBy("meet")
    shared = scratch.keep(
        _segments(docs, width, percent)
        .withColumn("least", F.min("key").over(meeting)).withColumn("most", F.max("key").over(meeting))
        .where("segment is not null or least <> most")
        .select(F.coalesce("segment", "meet").alias("segment"), F.col("key").alias("member"), "need"), "shared")
    leads = shared.groupBy("segment").agg(F.min("member").alias("lead"))
    classes = sketches.where("doc_id is not null").groupBy(F.col("key").alias("member")).agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    homes = scratch.keep(
        shared.join(leads, "segment").groupBy("member")
        .agg(F.min("lead").alias("lead"), F.count(F.lit(1)).alias("n_shared"), F.min("need").alias("need"))
        .where("n_shared >= need").select("member", "lead").join(classes, "member"),
        "homes")
    groups = scratch.keep(_grouped(homes, "member"), "groups")
    # A merge join at every size, since no bound is known for the ids.
    sets = scratch.keep(
        _members(docs.join(groups.select("member", "doc_id").hint("merge"), "doc_id"), width), "sets")
    next_group = Window.partitionBy("lead").orderBy("group")
    chain = groups.select("lead", "group").distinct() \
        .select(F.col("group").alias("one"), F.lead("group").over(next_group).alias("two")).where("two is not null")
    found = _compared(sets, groups, chain.unionByName(_with_itself(groups)), percent, scratch)
    roots = connected_components(found, scratch).withColumnRenamed("node", "member")

    # Most of a family is now one component.  Its other members get groups of their own.
    known = groups.join(roots, "member", "left").withColumn("part", F.coalesce("root", "member")).drop("root")
    largest = known.groupBy("lead", "part").count().groupBy("lead").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    known = known.join(largest, "lead")
    rest = _grouped(known.where("part <> main").drop("group", "main")
                    .withColumn("lead", F.xxhash64("lead", F.lit("rest"))), "part")
    known = scratch.keep(known.where("part = main").drop("main").unionByName(rest), "known")

    # Only segments that two components share can still hold a link.
    marked = shared.join(known.select("member", "group", "part"), "member")
    apart = marked.groupBy("segment").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a <> b")
    matrix = scratch.keep(
        marked.join(apart.select("segment"), "segment").groupBy("segment", "group")
        .agg(F.min("need").alias("need"), F.min("part").alias("low"), F.max("part").alias("high")), "matrix")
    pairs = matrix.alias("x").join(matrix.alias("y"), "segment") \
        .where("x.group < y.group and least(x.low, y.low) <> greatest(x.high, y.high)") \
        .groupBy(F.col("x.group").alias("one"), F.col("y.group").alias("two")) \
        .agg(F.count(F.lit(1)).alias("n_shared"), F.min(F.greatest("x.need", "y.need")).alias("need")) \
        .where("n_shared >= need").select("one", "two")
    late = _compared(sets, known, pairs.unionByName(_with_itself(rest)), percent, scratch)
    roots = connected_components(found.unionByName(late), scratch).withColumnRenamed("node", "key")

    rooted = scratch.keep(
        sketches.where("n > 0").join(roots, "key", "left").select("doc_id", "n", F.coalesce("root", "key").alias("root")),
        "rooted")
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = sketches.where("n = 0").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, the one with the smallest id.

    Columns stay unchanged, and of equal rows one stays.  Rows without
    ``doc_id`` are compared with equal rows only.  If an id has several
    texts, they stay or go together.
    """
    copies = similar_documents(docs, width, percent).where("component_id <> doc_id") \
        .select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti").dropDuplicates(["doc_id", "text"])
