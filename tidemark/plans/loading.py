"""End-to-end incremental loads.

One load moves one entity through five logged steps:

``get_mark``              read the entity's high-water mark
``extract_to_mirror``     rows dated after the mark, copied raw to the mirror
``transform_to_staging``  mirror rows cleaned and deduplicated into staging
``load_to_warehouse``     staging upserted into the star-schema table
``update_mark``           mark set to the latest date of that table

A step that raises is logged with status false and its traceback, and the
steps after it do not run.  Every write goes through
:class:`~tidemark.sources.store.Warehouse`, so a failed step leaves its
table as it was, and the mark is written last: rerunning a failed or
interrupted load is always safe.  Loads of different entities may run at the
same time: they share only marks and the step log, and each writes its own
mark and its own log rows.

Only the mark, step timings and a few counts reach the driver; table rows
stay on the executors.
"""

from __future__ import annotations

import threading
import traceback
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.checks import SchemaMismatch, schema_problems
from tidemark.operators.increment import (clean, extract, latest_per_key, mark_from_rows,
                                         read_mark, stage)
from tidemark.operators.marks import max_updated, seed_marks
from tidemark.operators.merge import batch_size_bound, row_bytes_sum, upsert, upsert_plan
from tidemark.schemas import COUNT_COLUMNS, CUSTOMERS, DEFAULT_AS_OF, ENTITIES, PRODUCTS, SALES, Entity
from tidemark.session import utc_now
from tidemark.functions.time import seconds_between
from tidemark.sources.store import Warehouse

# Mirror, staging and warehouse tables of every entity, plus the control tables.
ALL_TABLES = tuple(t for e in (CUSTOMERS, PRODUCTS, SALES)
                   for t in (e.mirror, e.staging, e.target)) + (
    "high_water_mark", "task_log", "action_log")


class LoadFailed(RuntimeError):
    """A load stopped at a step, so its table is not up to date."""


@dataclass
class LoadResult:
    """Outcome of one load run."""

    entity: str
    run_id: str
    succeeded: bool = True
    failed_step: str | None = None
    error: str | None = None
    mark: date | None = None
    extracted_rows: int | None = None
    staged_rows: int | None = None
    inserted_rows: int | None = None
    updated_rows: int | None = None
    log_rows: list[tuple] = field(default_factory=list)

    @property
    def name_conflict(self) -> bool:
        """Whether one id arrived with two names, which by rule leaves the table as it was."""
        return self.failed_step == "transform_to_staging" and "ConstraintViolation" in (self.error or "")

    def check(self) -> LoadResult:
        """This result, or ``LoadFailed`` for any failure other than a name conflict."""
        if not self.succeeded and not self.name_conflict:
            raise LoadFailed(f"{self.entity} load {self.run_id} failed in {self.failed_step}: {self.error}")
        return self


class StepLog:
    """Runs the steps of one job run and stores one task_log row as soon as each step ends.

    A run that is killed thus leaves the rows of the steps it finished.
    """

    def __init__(self, warehouse: Warehouse, dag_id: str, run_id: str):
        self.warehouse = warehouse
        self.dag_id = dag_id
        self.run_id = run_id
        self.rows: list[tuple] = []

    def run(self, task_id: str, action: Callable[[], dict[str, int] | None]) -> str | None:
        """Run one step; returns its traceback if it fails.

        ``action`` may return row counts by the name of their log column.
        """
        start = utc_now()
        try:
            counts, error = action() or {}, None
        except Exception:
            counts, error = {}, traceback.format_exc()
        end = utc_now()
        row = (self.dag_id, task_id, self.run_id, error is None, start, end,
               seconds_between(start, end), error, utc_now(), *[counts.get(c) for c in COUNT_COLUMNS])
        self.rows.append(row)
        self.warehouse.append_rows("task_log", [row])
        return error


def default_run_id(kind: str = "manual") -> str:
    """A run id in the step log's format, stamped with the current UTC time."""
    return f"{kind}__{utc_now().isoformat()}+00:00"


def staged_key_check(entity: Entity, dedup_key=None) -> tuple[str, ...] | None:
    """The staging key to verify before writing, or None when the dedup
    already guarantees it.

    Keeping one row per dedup key makes every superset of the (renamed)
    dedup key unique by construction; only products, which deduplicate on
    (id, name) but stage under id, can violate their staging key.
    """
    dedup = {entity.renamed(c) for c in (dedup_key or entity.dedup_key)}
    return None if dedup <= set(entity.staged_unique) else entity.staged_unique


def initialize(warehouse: Warehouse, tables: Iterable[str] = ALL_TABLES) -> DataFrame:
    """Create every missing table with its declared columns, keep existing
    tables and rows, and seed the three marks with 1900-01-01 where absent.
    Returns the mark table afterwards."""
    for name in tables:
        warehouse.create(name)
    marks = warehouse.read("high_water_mark")
    seeded = seed_marks(marks)
    if seeded.exceptAll(marks).limit(1).count():
        warehouse.replace("high_water_mark", seeded)
    return warehouse.read("high_water_mark")


def run_load(warehouse: Warehouse, entity: Entity, source: DataFrame, *,
             as_of: date = DEFAULT_AS_OF, run_id: str | None = None,
             **options) -> LoadResult:
    """One incremental load of ``entity`` from ``source`` into ``warehouse``; takes the options of :func:`load_steps`."""
    for _, result in load_steps(warehouse, entity, source, as_of=as_of, run_id=run_id, **options):
        pass
    return result


def load_steps(warehouse: Warehouse, entity: Entity, source: DataFrame, *,
               as_of: date = DEFAULT_AS_OF, run_id: str | None = None,
               interrupt: Callable[[str], None] | None = None,
               future_waits: bool = False,
               divide: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
               ) -> Iterator[tuple[str, LoadResult]]:
    """The steps of one load: each name after its step has ended and been logged, with the result so far.

    A caller that stops asking leaves everything as a killed process would,
    since nothing runs after the last step it saw.

    ``interrupt`` is called with each step name before the step runs; an
    exception it raises fails that step exactly as a real fault would.
    With ``future_waits``, rows dated after ``as_of`` are left for a later
    load, and the mark never lies after ``as_of``.
    ``divide`` splits the batch into rows to load and rows to set aside;
    these are appended to the table ``set_aside_<entity>`` with the run id.
    """
    for name in (entity.mirror, entity.staging, entity.target, "high_water_mark", "task_log"):
        warehouse.create(name)
    result = LoadResult(entity.name, run_id or default_run_id())
    log = StepLog(warehouse, entity.dag_id, result.run_id)
    state: dict = {}
    not_future = F.when(F.col("updated_at") <= F.lit(as_of), F.col("updated_at"))
    new_mark = max_updated(not_future if future_waits else "updated_at")

    def guarded(step: str, body: Callable[[], object]) -> Callable[[], object]:
        def action():
            if interrupt is not None:
                interrupt(step)
            return body()
        return action

    def get_mark():
        mark = mark_from_rows(warehouse.get_rows("high_water_mark", entity.name), entity.name, as_of)
        if future_waits and mark > as_of:
            mark = warehouse.read(entity.target).agg(new_mark.alias("mark")).first()["mark"]
            warehouse.put_row("high_water_mark", (entity.name, mark))
        state["mark"] = mark

    def extract_to_mirror():
        problems = schema_problems(source, entity.source_schema)
        if problems:
            raise SchemaMismatch(f"{entity.source}: {problems}")
        batch = extract(entity, source, state["mark"])
        if future_waits:
            batch = batch.where(F.col("updated_at") <= F.lit(as_of))
        written = warehouse.replace(entity.mirror, batch, only_if_rows=True)
        result.extracted_rows = written.rows
        return {"extracted_rows": written.rows}

    def transform_to_staging():
        batch = warehouse.read(entity.mirror)
        if divide:
            batch, aside = divide(batch)
            if result.extracted_rows:
                warehouse.append(f"set_aside_{entity.name}", aside.withColumn("run_id", F.lit(result.run_id)))
        staged = stage(entity, batch)
        written = warehouse.replace(entity.staging, staged, only_if_rows=True,
                                    unique_key=staged_key_check(entity),
                                    observe={"bytes": row_bytes_sum(staged)})
        result.staged_rows = written.rows
        if written.swapped:
            state["staged"] = (written.rows, int(written.metrics["bytes"] or 0))
        return {"staged_rows": written.rows}

    def load_to_warehouse():
        staged = warehouse.read(entity.staging)
        rows, size = state.get("staged") or batch_size_bound(staged)
        target = warehouse.read(entity.target)
        if rows == 0:
            state["new_mark"] = target.agg(new_mark.alias("mark")).first()["mark"]
            result.inserted_rows = result.updated_rows = 0
            return {"inserted_rows": 0, "updated_rows": 0}
        before = warehouse.row_count(entity.target)
        if warehouse.known_empty(entity.target):
            merged = staged
        else:
            plan = upsert_plan(warehouse.spark, rows, size, len(entity.upsert_key))
            merged = upsert(target, staged, entity.upsert_key, entity.update_cols, plan=plan)
        written = warehouse.replace(entity.target, merged,
                                    observe={"mark": new_mark})
        state["new_mark"] = written.metrics["mark"]
        # An upsert deletes nothing, so the table grows by exactly the new keys.
        result.inserted_rows = written.rows - before
        result.updated_rows = rows - result.inserted_rows
        return {"inserted_rows": result.inserted_rows, "updated_rows": result.updated_rows}

    def update_mark():
        warehouse.put_row("high_water_mark", (entity.name, state["new_mark"]))
        result.mark = state["new_mark"]

    steps = (("get_mark", get_mark), ("extract_to_mirror", extract_to_mirror),
             ("transform_to_staging", transform_to_staging),
             ("load_to_warehouse", load_to_warehouse), ("update_mark", update_mark))
    result.log_rows = log.rows
    for step, body in steps:
        error = log.run(step, guarded(step, body))
        if error:
            result.succeeded, result.failed_step, result.error = False, step, error
        yield step, result
        if error:
            return


def daily_load(warehouse: Warehouse, sources: dict[str, DataFrame], *,
               as_of: date = DEFAULT_AS_OF, run_id: str | None = None) -> list[LoadResult]:
    """Customers, products, then sales, once each.  The loads are
    independent: one that fails keeps its mark and stops neither other."""
    run_id = run_id or default_run_id("scheduled")
    return [run_load(warehouse, ENTITIES[name], sources[ENTITIES[name].source],
                     as_of=as_of, run_id=run_id)
            for name in ("customers", "products", "sales")]


def overlapping_loads(warehouse: Warehouse, sources: dict[str, DataFrame], *,
                      as_of: date = DEFAULT_AS_OF, run_id: str | None = None) -> list[LoadResult]:
    """The loads of :func:`daily_load`, all at the same time and with the same outcome.

    Each runs in its own thread, and Spark shares its executors among them.
    No load goes on before all have started.
    """
    run_id = run_id or default_run_id("scheduled")
    started = threading.Barrier(len(ENTITIES))

    def load(entity: Entity) -> LoadResult:
        started.wait()
        return run_load(warehouse, entity, sources[entity.source], as_of=as_of, run_id=run_id)

    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        runs = [pool.submit(inheritable_thread_target(warehouse.spark)(load), e) for e in ENTITIES.values()]
        return [r.result() for r in runs]


def reset_mark(warehouse: Warehouse, entity: Entity, since: date, run_id: str) -> bool:
    """Overwrite one mark (logged as step ``reset_mark``) ahead of a backfill."""
    log = StepLog(warehouse, entity.dag_id, run_id)
    return log.run("reset_mark", lambda: warehouse.put_row("high_water_mark", (entity.name, since))) is None


def backfill(warehouse: Warehouse, entity: Entity, source: DataFrame, since: date, *,
             as_of: date = DEFAULT_AS_OF, run_id: str | None = None) -> LoadResult:
    """Reload everything dated after ``since``: reset the mark, then load."""
    run_id = run_id or default_run_id("backfill")
    if not reset_mark(warehouse, entity, since, run_id):
        return LoadResult(entity.name, run_id, succeeded=False, failed_step="reset_mark")
    return run_load(warehouse, entity, source, as_of=as_of, run_id=run_id)


def replay_daily(warehouse: Warehouse, entity: Entity, source: DataFrame, *,
                 as_of: date = DEFAULT_AS_OF) -> list[LoadResult]:
    """One load per day from the day after the stored mark through
    ``as_of``.  On day D the source shows only rows dated on or before D,
    and the last day shows every row.  Each run reads the tables the
    previous run wrote, so lineage never spans more than one day, and the
    versions it replaced are deleted.  A day that fails ends the replay with
    ``LoadFailed``."""
    mark = read_mark(warehouse.read("high_water_mark"), entity.name, as_of)
    results = []
    day = mark + timedelta(days=1)
    while day <= as_of:
        visible = source if day == as_of else source.where(F.col("updated_at") <= F.lit(day))
        results.append(run_load(warehouse, entity, visible, as_of=as_of,
                                run_id=f"scheduled__{day.isoformat()}T00:00:00+00:00").check())
        warehouse.expire_versions()
        day += timedelta(days=1)
    return results


def load_days(warehouse: Warehouse, entity: Entity, source: DataFrame, first: date, last: date) -> list[LoadResult]:
    """One load a day from ``first`` through ``last``, each as of its day and leaving later rows to later loads.

    A source row with a mistyped date in the future thus neither enters the
    warehouse nor moves the mark past the sales still to come.

    The mark never falls after the first load, so what later loads can still
    extract is copied once to the table ``waiting_<entity>``, and they read
    only that.
    """
    days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    results = []
    for day in days:
        if len(results) == 1:
            waiting = extract(entity, source, min(results[0].mark, first)).where(F.col("updated_at") <= F.lit(last))
            warehouse.replace(f"waiting_{entity.name}", waiting)
            source = warehouse.read(f"waiting_{entity.name}")
        results.append(run_load(warehouse, entity, source, as_of=day, future_waits=True,
                                run_id=f"scheduled__{day.isoformat()}T00:00:00+00:00").check())
        warehouse.expire_versions()
    return results


def merge_source(warehouse: Warehouse, entity: Entity, source: DataFrame,
                 dedup_key=None) -> DataFrame:
    """Upsert a whole source table without a mark.

    Rows missing a required value are dropped and one row per
    ``dedup_key`` survives (null dates rank newest).  The batch is written
    to the staging table once, measuring its size while it is written, and
    upserted from there with the entity's key and update columns and the
    plan its size allows, so the deduplication of the whole source runs a
    single time.
    """
    warehouse.create(entity.target)
    cleaned = clean(source.select(*[f.name for f in entity.source_schema.fields]),
                    entity.required)
    latest = latest_per_key(cleaned, dedup_key or entity.dedup_key)
    batch = latest.select(*[F.col(c).alias(entity.renamed(c)) for c in latest.columns])
    written = warehouse.replace(entity.staging, batch, observe={"bytes": row_bytes_sum(batch)},
                                unique_key=staged_key_check(entity, dedup_key))
    staged = warehouse.read(entity.staging)
    if warehouse.known_empty(entity.target):
        merged = staged
    else:
        plan = upsert_plan(warehouse.spark, written.rows, int(written.metrics["bytes"] or 0),
                           len(entity.upsert_key))
        merged = upsert(warehouse.read(entity.target), staged, entity.upsert_key,
                        entity.update_cols, plan=plan)
    warehouse.replace(entity.target, merged)
    return warehouse.read(entity.target)
