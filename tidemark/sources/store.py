"""The warehouse store: catalog tables over Parquet with versioned replace.

Every table of a warehouse (mirror, staging, star schema, marks, logs) is a
Parquet table registered in one catalog database.  A replace never
overwrites files that a reader may still be scanning: the new contents go
to a fresh version folder, and only after the write has committed (and its
checks have passed) is the table pointed at it with ``ALTER TABLE ... SET
LOCATION``.  A failed or rejected write therefore leaves the table exactly
as it was, and executor loss during the write is handled by Spark's own
task retries and commit protocol.

Several loads may write at the same time, as long as no two write the same
star table.  Marks and step-log rows, which all loads share, are small files
of their own (:meth:`Warehouse.put_row`, :meth:`Warehouse.append_rows`).

Tables can also be attached read-only to existing Parquet data; the first
replace or append moves them into the warehouse folder without touching
the original files.  Only one process at a time may write to a warehouse
with attached tables.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import KEEPS_NULL_ROWS, NOT_NULL, STORED_SCHEMAS, ddl
from tidemark.session import run_folder, unique_suffix
from tidemark.sources.small_files import Folder, parquet_bytes


#: Table property of data that lies outside the warehouse and is never written to.
ATTACHED = "tidemark.attached"
#: Start of the name of a folder that holds each row of a control table in its own file.
ROW_FILES = "one-file-per-row-"


class ConstraintViolation(Exception):
    """A write was refused because the new contents break a declared rule."""


@dataclass
class WriteResult:
    """What a replace wrote: the table, its version folder and the observed metrics."""

    name: str
    location: str
    metrics: dict = field(default_factory=dict)
    swapped: bool = True

    @property
    def rows(self) -> int:
        return int(self.metrics.get("rows", 0))


class Warehouse:
    """A set of catalog tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._known: set[str] = set()
        self._owned: dict[str, bool] = {}
        self._empty: set[str] = set()
        self._written: dict[str, str] = {}
        self._replaced: list[str] = []
        self._results: dict[str, WriteResult] = {}
        self._complete: set[str] = set()
        self._lock = threading.RLock()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse in the shared working folder."""
        return cls(spark, run_folder(spark, label), f"tidemark_{uuid.uuid4().hex[:12]}")

    # -- names -----------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        if name in self._known:
            return True
        found = self.spark.catalog.tableExists(f"{self.database}.{name}")
        if found:
            self._known.add(name)
        return found

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}") \
            .where(F.col("col_name") == "Location").collect()
        return rows[0]["data_type"]

    def owns(self, name: str) -> bool:
        """True unless the table was attached and never replaced since.

        The table's own property says so; where its files lie doesn't matter.
        """
        if name not in self._owned:
            properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
            self._owned[name] = (ATTACHED, "true") not in [(r["key"], r["value"]) for r in properties]
        return self._owned[name]

    # -- creation --------------------------------------------------------
    def create(self, name: str, schema: T.StructType | None = None) -> bool:
        """Create ``name`` empty unless it exists, with its declared columns
        (or ``schema`` for a table that has no declaration)."""
        if self.exists(name):
            return False
        schema = STORED_SCHEMAS.get(name, schema)
        if schema is None:
            raise KeyError(f"no declared columns for table {name!r}")
        path = f"{self.root}/{name}/{unique_suffix()}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl(schema)}) "
            f"USING parquet LOCATION '{path}'")
        self._known.add(name)
        self._owned[name] = True
        self._empty.add(name)
        return True

    def known_empty(self, name: str) -> bool:
        """True when this warehouse created ``name`` and never wrote rows to it."""
        return name in self._empty

    def attach(self, name: str, path: str, schema: T.StructType | None = None) -> None:
        """Register existing Parquet data as table ``name``, read-only.

        ``schema`` is needed only for data that may have no files yet.
        """
        columns = f"({ddl(schema)}) " if schema else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {columns}USING parquet LOCATION '{path}' "
                       f"TBLPROPERTIES ('{ATTACHED}' = 'true')")
        self._known.add(name)
        self._owned[name] = False
        self._empty.discard(name)
        self._written.pop(name, None)

    # -- reads -----------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table with its declared columns; those it was stored without are null."""
        return aligned(self.spark.table(self.qualified(name)), name)

    def row_count(self, name: str) -> int:
        """Rows of a table, known from the write that made it or else counted."""
        last = self._last_write(name)
        return last.rows if last else self.spark.table(self.qualified(name)).count()

    def _last_write(self, name: str) -> WriteResult | None:
        """What this object last wrote to ``name``, unless the table has changed since."""
        last = self._results.get(name)
        if last and last.location.rsplit("/", 1)[-1] == self.location(name).rsplit("/", 1)[-1]:
            return last
        return None

    # -- writes ----------------------------------------------------------
    def replace(self, name: str, df: DataFrame, *, observe: dict[str, Column] | None = None,
                only_if_rows: bool = False, unique_key: tuple[str, ...] | None = None,
                files: int | None = None) -> WriteResult:
        """Replace the rows of ``name`` with ``df``: :meth:`write_version`, then :meth:`switch`.

        ``only_if_rows`` leaves the table untouched when ``df`` is empty.
        """
        result = self.write_version(name, df, observe=observe, unique_key=unique_key, files=files)
        if only_if_rows and result.rows == 0:
            result.swapped = False
            return result
        self.switch([result])
        return result

    def write_version(self, name: str, df: DataFrame, *, observe: dict[str, Column] | None = None,
                      unique_key: tuple[str, ...] | None = None, files: int | None = None,
                      restored: bool = False) -> WriteResult:
        """Write and check new contents for ``name`` in one pass over ``df``, without showing them yet.

        ``observe`` names extra aggregate metrics computed while writing
        (for example the new maximum date, for the mark).  Null counts of
        the table's required columns are observed the same way, and any null
        refuses the write.  The fact alone may keep the null-id rows that it
        already has, and with ``restored`` those of an earlier version.
        ``unique_key`` is checked on the written version.  ``files`` caps the
        number of files written, for small control tables.
        """
        self.create(name, df.schema)
        required = NOT_NULL.get(name, ())
        metrics = {"rows": F.count(F.lit(1))}
        metrics.update({f"null_{c}": F.count_if(F.col(c).isNull()) for c in required})
        metrics.update(observe or {})
        keeps = name in KEEPS_NULL_ROWS
        df = aligned(df, name)
        if keeps:
            metrics["null_rows"] = null_rows_digest(df.columns, required)
        obs = Observation(f"write_{name}_{uuid.uuid4().hex[:8]}")
        path = f"{self.root}/{name}/{unique_suffix()}"
        if files:
            df = df.coalesce(files)
        df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()]) \
            .write.mode("errorifexists").parquet(path)
        got = dict(obs.get)
        result = WriteResult(name, path, got)
        bad = {c: got[f"null_{c}"] for c in required if got[f"null_{c}"]}
        if bad and not restored and not (keeps and self._has_null_rows_of(result, required)):
            raise ConstraintViolation(f"{name}: null values in required columns {bad}")
        if unique_key:
            written = self.spark.read.parquet(path)
            repeated = key_repeats(written, unique_key).limit(5).collect()
            if repeated:
                sample = ", ".join(str(tuple(r)[:-1]) for r in repeated)
                raise ConstraintViolation(
                    f"{name}: key {unique_key} repeats for {sample}")
        return result

    def _has_null_rows_of(self, written: WriteResult, required: tuple[str, ...]) -> bool:
        """Whether every written row with a missing key was in the table before.

        Usually these rows are all unchanged, which their number and checksum
        show without comparing them.
        """
        table = self.read(written.name)
        last = self._last_write(written.name)
        if last:
            before = last.metrics["null_rows"]
        else:
            before = table.agg(null_rows_digest(table.columns, required).alias("d")).first()["d"]
        if before == written.metrics["null_rows"]:
            return True
        missing = any_null(required)
        rows = aligned(self.spark.read.parquet(written.location), written.name)
        return rows.where(missing).exceptAll(table.where(missing)).isEmpty()

    def switch(self, versions: list[WriteResult]) -> None:
        """Show written versions, all tables together.

        Only catalog entries change here.  Should one fail, those changed
        before it are set back, so either all tables show their new rows or none.
        """
        done = []
        try:
            for v in versions:
                done.append((v.name, self.location(v.name) if len(versions) > 1 else None))
                self._point(v.name, v.location)
        except Exception:
            for name, before in done:
                if before:
                    self._point(name, before)
            raise
        for v in versions:
            if not self.owns(v.name):
                self.spark.sql(f"ALTER TABLE {self.qualified(v.name)} SET TBLPROPERTIES ('{ATTACHED}' = 'false')")
                self._owned[v.name] = True
            if v.name in self._written:
                self._replaced.append(self._written[v.name])
            self._written[v.name] = v.location
            self._results[v.name] = v
            if v.rows:
                self._empty.discard(v.name)
            else:
                self._empty.add(v.name)

    def _point(self, name: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self._refresh(name)

    def _refresh(self, name: str) -> None:
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def expire_versions(self) -> int:
        """Delete the table versions that this object wrote and has since replaced.

        Returns their number.  Versions written by others or by earlier runs
        stay.  DataFrames that still read an expired version fail, so call
        this only between jobs.
        """
        context = self.spark.sparkContext
        expired, self._replaced = self._replaced, []
        for path in expired:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        return len(expired)

    def append(self, name: str, df: DataFrame, files: int | None = None) -> None:
        """Append rows; data attached from outside is first copied in.

        A null in a required column fails the write, and nothing is added.
        Appends may run at the same time, since each writes to a hidden
        folder of its own and then moves its files beside the others.
        """
        self.create(name, df.schema)
        self._take_over(name)
        df = aligned(df, name)
        for c in NOT_NULL.get(name, ()):
            refused = F.raise_error(F.lit(f"{name}: null in required column {c}"))
            df = df.withColumn(c, F.when(F.col(c).isNull(), refused.cast(df.schema[c].dataType)).otherwise(F.col(c)))
        if files:
            df = df.coalesce(files)
        folder = Folder(self.spark, self.location(name))
        part = f"_{uuid.uuid4().hex}"
        df.write.parquet(f"{folder.path}/{part}")
        folder.take_in(part)
        self._grown(name)

    def append_rows(self, name: str, rows: list[tuple]) -> None:
        """Append a few rows, in declared column order, as one small file and without a Spark job."""
        schema = STORED_SCHEMAS[name]
        self.create(name)
        self._refuse_nulls(name, rows)
        self._take_over(name)
        Folder(self.spark, self.location(name)).put(f"rows-{unique_suffix()}.parquet", parquet_bytes(rows, schema))
        self._grown(name)

    def put_row(self, name: str, row: tuple) -> None:
        """Add one row to a small control table, or replace the one with the same first column.

        Every row lies in a file of its own, so writers of different rows
        never undo each other's work.
        """
        self.create(name)
        self._refuse_nulls(name, [row])
        self._row_folder(name).put(_row_file(row[0]), parquet_bytes([row], STORED_SCHEMAS[name]))
        self._grown(name)

    def get_rows(self, name: str, key: str) -> list[tuple]:
        """The rows of a control table whose first column is ``key``, as they are stored now."""
        if ROW_FILES in self.location(name):
            found = Folder(self.spark, self.location(name)).get(_row_file(key)) or []
            return [tuple(r.values()) for r in found]
        table = self.read(name)
        return [tuple(r) for r in table.where(F.col(table.columns[0]) == F.lit(key)).limit(2).collect()]

    def _row_folder(self, name: str) -> Folder:
        """The table's folder, once it holds one file per row.

        The new folder's name follows from the old one, and files that are
        already there win.  So it doesn't matter if two writers do this at once.
        """
        with self._lock:
            now = self.location(name)
            if ROW_FILES in now:
                return Folder(self.spark, now)
            path = f"{self.root}/{name}/{ROW_FILES}{now.rstrip('/').rsplit('/', 1)[-1]}"
            folder = Folder(self.spark, path)
            for row in self.read(name).collect():
                folder.put(_row_file(row[0]), parquet_bytes([tuple(row)], STORED_SCHEMAS[name]), replace=False)
            self._point(name, path)
            if not self.owns(name):
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{ATTACHED}' = 'false')")
                self._owned[name] = True
            return folder

    def _take_over(self, name: str) -> None:
        """Make ``name`` ready for appends: in the warehouse's own folder and with all declared columns."""
        with self._lock:
            if not self.owns(name):
                self.replace(name, self.read(name))
            if name not in self._complete:
                present = {c.lower() for c in self.spark.table(self.qualified(name)).columns}
                declared = STORED_SCHEMAS.get(name, T.StructType())
                new = T.StructType([f for f in declared.fields if f.name.lower() not in present])
                if new.fields:
                    self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({ddl(new)})")
                self._complete.add(name)

    def _refuse_nulls(self, name: str, rows: list[tuple]) -> None:
        names = STORED_SCHEMAS[name].names
        for c in NOT_NULL.get(name, ()):
            if any(r[names.index(c)] is None for r in rows):
                raise ConstraintViolation(f"{name}: null in required column {c}")

    def _grown(self, name: str) -> None:
        self._refresh(name)
        self._empty.discard(name)
        self._results.pop(name, None)


def _row_file(key: str) -> str:
    """File name of a control row; any key gives a valid and different one."""
    return f"row-{key.encode().hex()}.parquet"


def aligned(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the columns that table ``name`` declares, null where it lacks one."""
    schema = STORED_SCHEMAS.get(name)
    if schema is None:
        return df
    present = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(present[f.name]) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def any_null(columns) -> Column:
    """True where one of the columns is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_rows_digest(columns, required) -> Column:
    """Aggregate: number and checksum of the rows that miss a required value, whatever their order."""
    missing = any_null(required)
    return F.struct(F.count_if(missing).alias("rows"),
                    F.sum(F.when(missing, F.xxhash64(*columns).cast("decimal(38,0)"))).alias("checksum"))


def key_repeats(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values that occur more than once among rows with a complete key."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return (df.where(complete).groupBy(*keys).count().where(F.col("count") > 1))
