"""Loads that overlap, stop or meet bad rows, and repairs of the warehouse."""

from __future__ import annotations

from datetime import date

import pytest

from tests.conftest import assert_same_rows
from tidemark.operators import purchases
from tidemark.plans import load_jobs, loading, upkeep
from tidemark.schemas import ENTITIES, SALES, TABLE_SCHEMAS
from tidemark.session import run_folder
from tidemark.sources import snapshot
from tidemark.sources.files import SourceFolder
from tidemark.sources.store import ConstraintViolation, Warehouse

AS_OF = date(2026, 3, 1)
STAR = ("dwh_dim_customers", "dwh_dim_products", "dwh_fact_sales", "high_water_mark")


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def contents(wh):
    return {name: sorted(map(str, wh.read(name).collect())) for name in STAR}


def sources(spark, folder):
    src = SourceFolder(spark, folder)
    return {e.source: src.raw(e.source) for e in ENTITIES.values()}


def test_rows_with_future_dates_wait_and_never_move_the_mark(spark):
    d = [date(2026, 3, n) for n in range(1, 9)]
    rows = [(1, 1, 1, date(2026, 2, 25)), (2, 1, 5, d[1]), (3, 1, 7, d[7]), (4, 1, 9, date(2099, 12, 31)), (1, 1, 3, d[4])]
    wh = Warehouse.scratch(spark, "future")
    loading.initialize(wh)
    wh.replace("dwh_fact_sales", frame(spark, "dwh_fact_sales", [(9, 9, 9, date(2026, 2, 20)), (8, 8, 8, date(2099, 1, 1))]))
    wh.put_row("high_water_mark", ("sales", date(2099, 1, 1)))
    results = loading.load_days(wh, SALES, frame(spark, "opr_sales", rows), d[0], d[6])
    assert [r.mark for r in results] == [date(2026, 2, 25)] + [d[1]] * 6
    assert_same_rows(wh.read("dwh_fact_sales").collect(), [
        (9, 9, 9, date(2026, 2, 20)), (8, 8, 8, date(2099, 1, 1)), (1, 1, 3, date(2026, 2, 25)), (2, 1, 5, d[1])])


@pytest.mark.parametrize("mark", [None, date(2026, 2, 20), date(2099, 1, 1)])
def test_later_daily_loads_read_only_the_rows_still_waiting(spark, monkeypatch, tmp_path, mark):
    frame(spark, "dwh_fact_sales", [
        (1, 1, 5, date(2026, 2, 10)), (2, 1, 5, date(2026, 3, 2)), (None, 1, 6, None), (3, 3, 1, date(2099, 1, 1)),
    ]).write.parquet(str(tmp_path / "fact"))
    source = frame(spark, "opr_sales", [
        (1, 1, 7, date(2026, 2, 9)), (1, 2, 8, date(2026, 2, 15)), (2, 2, None, date(2026, 3, 1)),
        (2, 1, 9, date(2026, 3, 2)), (2, 1, 9, date(2026, 3, 2)), (None, 2, 1, date(2026, 3, 2)),
        (4, 1, 1, date(2026, 3, 3)), (1, 1, 2, date(2026, 3, 3)), (5, 5, 1, date(2099, 12, 31)), (6, 6, 1, None)])
    days = [date(2026, 3, n) for n in (1, 2, 3)]
    load, seen = loading.run_load, []

    def loaded(run):
        wh = Warehouse.scratch(spark, "waiting")
        wh.attach("dwh_fact_sales", str(tmp_path / "fact"))
        wh.put_row("high_water_mark", ("sales", mark))
        steps = [(r.mark, r.extracted_rows, r.staged_rows, r.inserted_rows) for r in run(wh)]
        return steps, sorted(map(str, wh.read("dwh_fact_sales").collect()))

    expected = loaded(lambda wh: [load(wh, SALES, source, as_of=day, future_waits=True) for day in days])
    monkeypatch.setattr(loading, "run_load", lambda wh, entity, rows, **options: (
        seen.append(rows.count()) or load(wh, entity, rows, **options)))
    assert loaded(lambda wh: loading.load_days(wh, SALES, source, days[0], days[-1])) == expected
    assert seen[0] == source.count() and max(seen[1:]) <= source.count() - 3


def test_source_deletes_go_once_and_are_archived(spark, odd):
    src = SourceFolder(spark, odd)
    wh = load_jobs.open_warehouse(spark, odd, "deletes")
    before = contents(wh)
    with pytest.raises(upkeep.EmptySource):
        upkeep.propagate_source_deletes(wh, src["opr_customers"], src["opr_products"].limit(0))
    assert contents(wh) == before
    removed = upkeep.propagate_source_deletes(wh, src["opr_customers"], src["opr_products"]).collect()
    for name in STAR[:3]:
        archive = wh.read(upkeep.removed_table(name)).drop("removal").collect()
        assert len(archive) == sum(r["table_name"] == name for r in removed) > 0
        assert sorted(before[name]) == sorted([*map(str, archive), *map(str, wh.read(name).collect())])
    assert upkeep.propagate_source_deletes(wh, src["opr_customers"], src["opr_products"]).count() == 0


def test_restore_brings_back_every_row_and_needs_a_whole_backup(spark, odd):
    wh = load_jobs.open_warehouse(spark, odd, "restore")
    before = contents(wh)
    out, started = run_folder(spark, "backups"), loading.utc_now()
    base = f"{out}/{snapshot.snapshot_stamp(started)}"
    snapshot.snapshot_export(spark, {n: wh.read(n) for n in STAR[:3]}, out, started)
    loading.daily_load(wh, sources(spark, odd))
    loaded = contents(wh)
    with pytest.raises(upkeep.IncompleteBackup):
        upkeep.restore(wh, base)
    assert contents(wh) == loaded
    SourceFolder(spark, odd)["high_water_mark"].write.parquet(f"{base}/high_water_mark")
    report = {r["table_name"]: r for r in upkeep.restore(wh, base).collect()}
    assert contents(wh) == before
    for name in STAR:
        surplus = list(loaded[name])
        for row in before[name]:
            if row in surplus:
                surplus.remove(row)
        assert tuple(report[name])[1:] == (len(loaded[name]), len(before[name]), len(surplus))
    loading.daily_load(wh, sources(spark, odd))
    assert contents(wh) == loaded


def test_several_tables_switch_together_or_not_at_all(spark):
    wh = Warehouse.scratch(spark, "together")
    row = frame(spark, "dwh_dim_customers", [(1, "a", "Peru", AS_OF)])
    wh.replace("dwh_dim_customers", row)
    good = wh.write_version("dwh_dim_customers", row.union(row.selectExpr("2L", "name", "country", "updated_at")))
    bad = wh.write_version("dwh_dim_products", frame(spark, "dwh_dim_products", []))
    bad.name = "no_such_table"
    with pytest.raises(Exception):
        wh.switch([good, bad])
    assert wh.read("dwh_dim_customers").count() == 1


def test_respelled_countries_are_stable_and_keep_their_old_value(spark):
    rows = [(1, "a", "Peru", None), (2, "b", " PERU  ", AS_OF), (3, "c", "Peru ", None), (4, "d", "", None),
            (5, "e", "　", None), (6, "f", None, None), (7, "g", "perú", None), (8, "h", "Mali", None), (9, "i", "MALI", None)]
    wh = Warehouse.scratch(spark, "countries")
    wh.replace("dwh_dim_customers", frame(spark, "dwh_dim_customers", rows))
    assert_same_rows(upkeep.standardise_countries(wh).collect(),
                     [(2, " PERU  ", "Peru"), (3, "Peru ", "Peru"), (8, "Mali", "MALI")])
    assert upkeep.standardise_countries(wh).count() == 0
    new = {1: "Peru", 2: "Peru", 3: "Peru", 8: "MALI"}
    assert_same_rows(wh.read("dwh_dim_customers").collect(), [(i, n, new.get(i, c), d) for i, n, c, d in rows])


def test_writes_never_add_rows_without_an_id(spark):
    path = run_folder(spark, "given")
    null = (None, "x", "Peru", None)
    frame(spark, "dwh_dim_customers", [null]).write.parquet(path)
    wh = Warehouse.scratch(spark, "nulls")
    wh.attach("dwh_dim_customers", path)
    with pytest.raises(ConstraintViolation):
        wh.replace("dwh_dim_customers", frame(spark, "dwh_dim_customers", [null]))
    with pytest.raises(ConstraintViolation):
        wh.append("dwh_dim_customers", frame(spark, "dwh_dim_customers", [(1, "x", "Peru", None)]))

    fact = run_folder(spark, "given")
    kept = [(None, 1, 5, None), (None, 1, 5, None), (1, None, 2, AS_OF), (1, 1, 1, AS_OF)]
    frame(spark, "dwh_fact_sales", kept).write.parquet(fact)
    wh.attach("dwh_fact_sales", fact)
    wh.replace("dwh_fact_sales", frame(spark, "dwh_fact_sales", kept))
    for changed in ([(None, 1, 6, None)] + kept[1:], kept + kept[:1]):
        with pytest.raises(ConstraintViolation):
            wh.replace("dwh_fact_sales", frame(spark, "dwh_fact_sales", changed))
    wh.replace("dwh_fact_sales", frame(spark, "dwh_fact_sales", kept[1:]))


def test_one_customer_with_all_products_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(purchases, "PAIRED_AT_ONCE", 7)
    rows = [(1, p, 1, None) for p in range(60)] + [(c, p, 2, AS_OF) for c in range(2, 9) for p in range(c, 60, c)]
    rows += [(None, 1, 1, None), (2, None, 1, None), (3, 1, 0, None), (3, 7, -1, None), *rows[:50]]
    baskets = {}
    for c, p, qty, _ in rows:
        if c is not None and p is not None and qty > 0:
            baskets.setdefault(c, set()).add(p)
    buyers = {p: sum(p in b for b in baskets.values()) for p in range(60)}
    expected = []
    for a in range(60):
        for b in range(a + 1, 60):
            both = sum(a in k and b in k for k in baskets.values())
            if both >= 2:
                expected.append((a, b, both, buyers[a], buyers[b], both * len(baskets) / (buyers[a] * buyers[b])))
    got = purchases.products_bought_together(frame(spark, "opr_sales", rows), min_customers=2)
    assert_same_rows(got.collect(), expected)


def test_greatest_buyers_count_for_pairs_without_making_them(spark, monkeypatch):
    # Customers 0 and 1 buy all 80 products, the others two or three neighbouring ones.
    baskets = {c: set(range(80)) for c in (0, 1)}
    baskets |= {c: {c % 40 * 2, c % 40 * 2 + 1} | ({7} if c % 3 else set()) for c in range(2, 242)}
    rows = [(c, p, 1, AS_OF) for c, basket in baskets.items() for p in sorted(basket)]
    buyers = {p: sum(p in b for b in baskets.values()) for p in range(80)}
    expected = []
    for a in range(80):
        for b in range(a + 1, 80):
            both = sum(a in k and b in k for k in baskets.values())
            if both >= 6:
                expected.append((a, b, both, buyers[a], buyers[b], both * len(baskets) / (buyers[a] * buyers[b])))
    made = []
    make = purchases.made_pairs
    monkeypatch.setattr(purchases, "made_pairs", lambda b: made.append(make(b)) or made[-1])
    got = purchases.products_bought_together(frame(spark, "opr_sales", rows), min_customers=6)
    assert_same_rows(got.collect(), expected)
    assert made[0].count() <= sum(len(b) * (len(b) - 1) // 2 for c, b in baskets.items() if c > 1)
