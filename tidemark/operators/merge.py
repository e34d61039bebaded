"""Keyed upsert of a batch into a Parquet-backed table.

Plain Parquet has no MERGE, so an upsert produces the complete new table:
target rows with their matched columns replaced, plus batch rows whose key
is new.  Three physical plans are used, chosen from the measured size of
the batch (:func:`choose_plan`):

* ``broadcast``: the batch fits the broadcast limit (the daily increment,
  up to a measured 128 MB by default).  It is broadcast; the target is
  scanned once in full and, unless a match replaces whole rows, once for
  its key columns only.  It is never shuffled.
* ``broadcast_keys``: only the batch's keys fit.  They are broadcast to
  split the target, without a shuffle, into untouched rows (written
  through as they are) and rows whose key the batch carries; only those
  and the batch are shuffled for the merge.
* ``shuffle``: a full outer join on the key.  Keys are unique on both
  sides, so no key is hot; target rows with a null key part can never
  match and bypass the join, so they cannot pile up in the one partition
  that null keys hash to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.increment import all_present

_NEW = "_new_"
_HIT = "_batch_hit"
_OLD = "_target_hit"


def upsert(target: DataFrame, batch: DataFrame, keys, update_cols,
           broadcast_batch: bool = False, plan: str | None = None) -> DataFrame:
    """Target after applying ``batch``: matched rows take ``update_cols``
    from the batch (a null overwrites), new keys are inserted with all
    columns, and nothing is deleted.  ``batch`` must be unique on ``keys``.

    ``plan`` is ``broadcast``, ``broadcast_keys`` or ``shuffle``; without
    it, ``broadcast_batch`` picks between the first and the last.
    """
    keys = list(keys)
    plan = plan or ("broadcast" if broadcast_batch else "shuffle")
    cols = target.columns
    batch = batch.select(*cols)
    if plan == "broadcast" and {*keys, *update_cols} == set(cols):
        # A match replaces the whole row, so the batch takes the place of all rows it matches.
        return target.join(F.broadcast(batch.select(*keys)), keys, "left_anti").select(*cols).unionByName(batch)
    if plan == "broadcast":
        new = batch.select(*keys, *[F.col(c).alias(_NEW + c) for c in update_cols],
                           F.lit(True).alias(_HIT))
        joined = target.join(F.broadcast(new), keys, "left")
        updated = joined.select(*[
            F.when(F.col(_HIT), F.col(_NEW + c)).otherwise(F.col(c)).alias(c)
            if c in update_cols else F.col(c) for c in cols])
        hits = target.select(*keys).join(F.broadcast(batch.select(*keys)), keys, "left_semi")
        inserts = batch.join(F.broadcast(hits), keys, "left_anti")
        return updated.unionByName(inserts)
    if plan == "broadcast_keys":
        carried = batch.select(*keys, F.lit(True).alias(_HIT))
        flagged = target.join(F.broadcast(carried), keys, "left")
        untouched = flagged.where(F.col(_HIT).isNull()).select(*cols)
        touched = flagged.where(F.col(_HIT)).select(*cols)
        return untouched.unionByName(_full_outer_upsert(touched, batch, keys, update_cols))
    return _full_outer_upsert(target, batch, keys, update_cols)


def _full_outer_upsert(target: DataFrame, batch: DataFrame, keys: list[str], update_cols
                       ) -> DataFrame:
    cols = target.columns
    payload = [c for c in cols if c not in keys]
    complete = all_present(keys)
    untouched = target.where(~complete)
    old = target.where(complete).withColumn(_OLD, F.lit(True))
    new = batch.select(*keys, *[F.col(c).alias(_NEW + c) for c in payload],
                       F.lit(True).alias(_HIT))
    joined = old.join(new, keys, "full_outer")
    merged = joined.select(*keys, *[
        (F.when(F.col(_HIT), F.col(_NEW + c)).otherwise(F.col(c)) if c in update_cols
         else F.when(F.col(_OLD), F.col(c)).otherwise(F.col(_NEW + c))).alias(c)
        for c in payload])
    return merged.select(*cols).unionByName(untouched)


PLANS = ("broadcast", "broadcast_keys", "shuffle")


def upsert_plan(spark, rows: int, size: int, key_count: int) -> str:
    """The plan for a measured batch: ``tidemark.upsert.plan`` when set,
    otherwise :func:`choose_plan` under the session's broadcast limit."""
    forced = spark.conf.get("tidemark.upsert.plan", None)
    if forced:
        if forced not in PLANS:
            raise ValueError(f"tidemark.upsert.plan must be one of {PLANS}, not {forced!r}")
        return forced
    return choose_plan(rows, size, key_count, broadcast_limit(spark))


def choose_plan(rows: int, size: int, key_count: int, limit: int) -> str:
    """Upsert plan for a batch of ``rows`` rows and ``size`` measured bytes.

    The in-memory broadcast relation is taken as twice the row data; a
    key-only relation as twice eight bytes per key column plus a row
    overhead.
    """
    if 2 * size <= limit:
        return "broadcast"
    if 2 * rows * (8 * key_count + 16) <= limit:
        return "broadcast_keys"
    return "shuffle"


def insert_if_absent(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Add the rows whose key is absent; existing rows win."""
    keys = list(keys)
    return target.unionByName(rows.select(*target.columns).join(
        target.select(*keys), keys, "left_anti"))


def row_bytes_sum(batch: DataFrame) -> Column:
    """Aggregate bounding the in-memory size of ``batch`` in bytes.

    Strings are measured by their UTF-8 length; every other value is
    counted as eight bytes, plus a fixed per-row overhead.
    """
    width = F.lit(16)
    for f in batch.schema.fields:
        if f.dataType.simpleString() == "string":
            width = width + F.coalesce(F.octet_length(f.name), F.lit(0))
        else:
            width = width + F.lit(8)
    return F.coalesce(F.sum(width), F.lit(0))


def batch_size_bound(batch: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a batch, measured in one aggregate."""
    got = batch.agg(F.count(F.lit(1)).alias("rows"), row_bytes_sum(batch).alias("bytes")).first()
    return int(got["rows"]), int(got["bytes"])


# Default largest upsert batch, in bytes of measured row data, that is
# broadcast.  The batch size is measured exactly (not estimated), so this can
# safely exceed Spark's threshold for estimated sizes.
DEFAULT_UPSERT_BROADCAST_BYTES = 128 << 20


def broadcast_limit(spark) -> int:
    """Largest measured batch, in bytes, that an upsert broadcasts.

    Set ``tidemark.upsert.maxBroadcastBytes`` to change it; a value of 0
    (or ``spark.sql.autoBroadcastJoinThreshold`` = -1) disables the
    broadcast plan.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip() == "-1":
        return 0
    raw = spark.conf.get("tidemark.upsert.maxBroadcastBytes", None)
    if raw is None:
        return DEFAULT_UPSERT_BROADCAST_BYTES
    try:
        return max(int(raw), 0)
    except ValueError:
        return max(_parse_bytes(raw), 0)


def _parse_bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
    text = text.strip().lower().rstrip("b") or "0"
    if text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)
