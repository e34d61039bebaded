"""Column expressions and helpers."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder, duck
from tidemark.functions.text import error_type, is_blank, key_text, normalized_text
from tidemark.functions.time import elapsed_seconds, seconds_between
from tidemark.sources.jdbc import range_predicates

# Made-up tracebacks for the test.
TRACEBACKS = [
    ("Traceback (most recent call last):\n  File \"x.py\", line 1\nValueError: bad value\n",
     "ValueError"),
    ("Traceback:\n  File \"y.py\"\npsycopg2.errors.UniqueViolation: dup\nDETAIL:  Key (id)=(1)\n\n",
     "DETAIL"),
    ("Traceback:\n  File \"z.py\"\n   KeyboardInterrupt   \n   \n", "KeyboardInterrupt"),
    ("  \n\t\n", None),
    (None, None),
    ("single line without colon", "single line without colon"),
    ("a: b: c", "a"),
]


def test_error_type_takes_last_non_blank_line(spark):
    df = spark.createDataFrame([(m,) for m, _ in TRACEBACKS], "m string")
    got = [r[0] for r in df.select(error_type(F.col("m"))).collect()]
    assert got == [t for _, t in TRACEBACKS]


def test_elapsed_seconds_matches_driver_timing(spark):
    start, end = datetime(2026, 1, 1, 0, 0, 0, 1), datetime(2026, 1, 1, 0, 1, 2, 345678)
    df = spark.createDataFrame([(start, end)], "s timestamp_ntz, e timestamp_ntz")
    got = df.select(elapsed_seconds(F.col("s"), F.col("e"))).first()[0]
    assert got == seconds_between(start, end) == Decimal("62.346")


def test_logged_durations_agree_with_their_times(spark):
    log = spark.read.parquet(f"{data_folder('sf0.01')}/task_log.parquet")
    off = log.where(F.abs(elapsed_seconds(F.col("start_time"), F.col("end_time"))
                          - F.col("duration_seconds")) > F.lit(Decimal("0.001")))
    assert off.count() == 0


def test_text_helpers(spark):
    df = spark.createDataFrame([(" \tChile\n",), ("",), (" \t",), ("ÉIRE ",)], "c string")
    rows = df.select(is_blank(F.col("c")), normalized_text(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(False, "chile"), (False, ""), (True, ""),
                                        (False, "éire")]
    keys = spark.createDataFrame([(1, None), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in keys.select(key_text(F.col("a"), F.col("b"))).collect()] == [
        "1|null", "null|2"]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_range_predicates_read_every_row_once(partitions):
    con = duck(data_folder("sf0.01"))
    total = con.execute("SELECT count(*) FROM opr_sales").fetchall()[0][0]
    lo, hi = con.execute("SELECT min(customerid), max(customerid) FROM opr_sales").fetchall()[0]
    preds = range_predicates("customerid", lo + 5, hi - 5, partitions)
    counts = [con.execute(f"SELECT count(*) FROM opr_sales WHERE {p}").fetchall()[0][0]
              for p in preds]
    assert sum(counts) == total
    assert preds[-1] == "customerid IS NULL"


def test_day_boundaries_do_not_depend_on_session_time_zone(spark):
    from tests.conftest import assert_same_rows
    from tidemark.plans import log_jobs
    from tidemark.streaming import jobs as stream_jobs
    folder = data_folder("sf0.01")
    con = duck(folder)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        daily = [tuple(r) for r in stream_jobs.stream_daily_qty(spark, folder).collect()]
        rates = [tuple(r) for r in log_jobs.failure_rate_by_day(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(daily, con.execute(stream_jobs.STREAM_DAILY_QTY_SQL).fetchall(), "daily")
    from tidemark.operators.steplog import FAILURE_RATE_BY_DAY_SQL
    assert_same_rows(rates, con.execute(FAILURE_RATE_BY_DAY_SQL).fetchall(), "rates")
