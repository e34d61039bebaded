"""Date and time expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as decimal(12,3), rounded half up."""
    micros = F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(1_000_000), 3).cast("decimal(12,3)")


def seconds_between(start: datetime, end: datetime) -> Decimal:
    """Driver-side twin of :func:`elapsed_seconds` for step timings."""
    micros = (end - start) // timedelta(microseconds=1)
    return (Decimal(micros) / Decimal(1_000_000)).quantize(Decimal("0.001"), ROUND_HALF_UP)


def calendar(spark: SparkSession, first: date, last: date, name: str = "day"):
    """One row per day from ``first`` through ``last``, generated on Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def utc_day(ts: Column) -> Column:
    """Calendar day of a UTC timestamp."""
    return F.to_date(ts)


def timestamp_literal(value: datetime | date) -> Column:
    """A naive datetime (or a date, at midnight) as a time-zone-free
    timestamp literal, unaffected by the session or process time zone."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
