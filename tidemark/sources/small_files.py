"""Single small Parquet files, written and read by the driver without a Spark job.

Marks and step-log rows are a few hundred bytes each, and several loads
write them at once.  Each goes into a file of its own, so no writer can
disturb another.  A file is written under a hidden name and renamed, so
readers see it whole or not at all.  All paths go through Hadoop's file
system, wherever the warehouse lies.
"""

from __future__ import annotations

import io
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def parquet_bytes(rows: list[tuple], schema: T.StructType) -> bytes:
    """The rows as one uncompressed Parquet file."""
    arrow = to_arrow_schema(schema)
    columns = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)]
    out = io.BytesIO()
    pq.write_table(pa.Table.from_arrays(columns, schema=arrow), out, compression="none")
    return out.getvalue()


class Folder:
    """Whole small files below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = path.rstrip("/")
        fs = self._at("").getFileSystem(self._conf)
        self._local = fs.getUri().getScheme() == "file"
        # The local file system keeps checksums in files of their own, which can't be replaced at the same moment.
        checked = is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem")
        self._fs = fs.getRawFileSystem() if checked else fs

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def put(self, name: str, data: bytes, replace: bool = True) -> None:
        """Write one file; an existing one is replaced, or kept if ``replace`` is false."""
        target = self._at(name)
        if not replace and self._fs.exists(target):
            return
        hidden = self._at(f"_{uuid.uuid4().hex}")
        stream = self._fs.create(hidden, False)
        stream.write(data)
        stream.close()
        if self._local:
            self._fs.rename(hidden, target)
            return
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf) \
            .rename(hidden, target, options)

    def get(self, name: str) -> list[dict] | None:
        """The rows of one file, or None if there is no such file."""
        path = self._at(name)
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        data = self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        stream.close()
        return pq.read_table(io.BytesIO(bytes(data))).to_pylist()

    def take_in(self, part: str) -> None:
        """Move the data files that Spark wrote to the subfolder ``part`` up into this folder."""
        tag = uuid.uuid4().hex[:12]
        for status in self._fs.listStatus(self._at(part)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                self._fs.rename(status.getPath(), self._at(f"{tag}-{name}"))
        self._fs.delete(self._at(part), True)
