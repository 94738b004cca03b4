"""A folder of stored warehouse tables with all-or-nothing replacement.

Each table lives under ``<root>/<name>/`` as numbered versions
(``version-<millis>-<id>``), each a complete Parquet write. A write goes to a
fresh version folder; Spark's commit protocol drops a ``_SUCCESS`` marker
there only after every task has committed, and readers take the newest
version that has the marker. So a stopped write is never visible: readers see
the previous table, or no table if none was ever completed. Nothing is
deleted; earlier versions stay until an operator removes them.

A table that is changed by key can be stored in buckets instead. Its versions
are then lists of where each bucket's rows lie, so a change writes the buckets
that it touches and a new list, and all other files stay in place.

The root is any Hadoop-compatible path (a shared folder on a cluster).
"""

from __future__ import annotations

import time
import uuid

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "version-"
_MARKER = "_SUCCESS"
_LIST_SUFFIX = "-buckets"


def _new_version() -> str:
    return f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def gather(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each folder brought together and in order, before broadcast lookups make them wider."""
    together = df.hint("rebalance", *[F.col(c) for c in partition_by]).sortWithinPartitions(*partition_by)
    return keep_order(together)


def keep_order(df: DataFrame) -> DataFrame:
    """``df`` as it is; Spark would drop a sort that stands right below a join, though broadcast joins keep the order."""
    return df.where(F.spark_partition_id() >= 0)


class Warehouse:
    """Stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop file system access through the session's JVM gateway.
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def table_folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of ``name``, oldest first."""
        folder = self.table_folder(name)
        fs = self._fs(folder)
        path = self._path(folder)
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(_VERSION_PREFIX):
                if fs.exists(self._path(f"{child.toString()}/{_MARKER}")):
                    found.append(child.toString())
        return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])

    def current(self, name: str) -> str | None:
        """Folder of the newest complete version, or None."""
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def tables(self) -> list[str]:
        """Names of the tables with a complete version."""
        fs = self._fs(self.root)
        root = self._path(self.root)
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in names if self.exists(n))

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        folder = self.current(name)
        if folder is None:
            raise KeyError(f"no stored table {name!r} under {self.root}")
        if folder.endswith(_LIST_SUFFIX):
            return self.spark.read.parquet(*[place for _, place in self._buckets(name)[1].items()])
        return self.spark.read.parquet(folder)

    def _buckets(self, name: str) -> tuple[int, dict[int, str]]:
        """Into how many buckets a table is cut, and the folder of each that has rows; none if it is not."""
        folder = self.current(name)
        if folder is None or not folder.endswith(_LIST_SUFFIX):
            return 0, {}
        rows = self.spark.read.parquet(folder).collect()
        return rows[0]["buckets"], {r["bucket"]: f"{self.table_folder(name)}/{r['place']}" for r in rows}

    def merge_by_key(self, name: str, batch: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame], buckets: int = 64) -> int:
        """Replace the rows of the buckets that ``batch`` touches by ``merge`` of their rows and the batch's; returns rows written.

        A row's bucket follows from ``key``, whose values ``merge`` must keep
        apart: it may only look at rows of equal keys. A new table is cut into
        ``buckets``; a table stored whole is cut at its first merge.
        """
        known, places = self._buckets(name)
        bucket = F.pmod(F.xxhash64(key), F.lit(known or buckets)).cast("int")
        rows = batch
        if known:
            touched = {r[0] for r in batch.select(bucket).distinct().collect()}
            held = [place for k, place in sorted(places.items()) if k in touched]
            if held:
                rows = self.spark.read.parquet(*held).unionByName(batch)
        elif self.exists(name):
            rows = self.read(name).unionByName(batch)
        place, written = f"rows-{uuid.uuid4().hex}", Observation(f"merge-{uuid.uuid4().hex}")
        merged = merge(rows).withColumn("__bucket", bucket).repartitionById(known or buckets, "__bucket")
        merged.observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set("__bucket").alias("buckets")).write.parquet(
            f"{self.table_folder(name)}/{place}", partitionBy="__bucket"
        )
        now = {k: p.removeprefix(f"{self.table_folder(name)}/") for k, p in places.items()}
        now |= {k: f"{place}/__bucket={k}" for k in written.get["buckets"]}
        if not now:
            return self.write(name, batch)
        version = f"{self.table_folder(name)}/{_new_version()}{_LIST_SUFFIX}"
        entries = [(k, known or buckets, p) for k, p in sorted(now.items())]
        self.spark.createDataFrame(entries, "bucket int, buckets int, place string").coalesce(1).write.parquet(version)
        return int(written.get["rows"])

    def row_count(self, name: str) -> int:
        """Rows of the current version; 0 when the table is missing."""
        return self.read(name).count() if self.exists(name) else 0

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), gathered: bool = False) -> int:
        """Store ``df`` as the new version of ``name``, wholly replacing what readers see; returns rows written.

        The rows are counted while they are written, without reading them back.
        Readers that filter on a column of ``partition_by`` read only its folders. Rows of one folder are
        brought together first, so the number of files follows their size and not the number of tasks;
        adaptive execution splits a large folder over many tasks. ``gathered`` rows went through :func:`gather`
        before they got all their columns, and are written where they are.
        """
        version = _new_version()
        folder = f"{self.table_folder(name)}/{version}"
        written = Observation(f"write-{name}-{version}")
        if partition_by and not gathered:
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            folder, partitionBy=list(partition_by) or None
        )
        return int(written.get["rows"])

    def register_views(self) -> list[str]:
        """Expose every stored table as a temporary view of its name, for SQL; returns the names."""
        names = self.tables()
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def query(self, name_or_sql: str) -> DataFrame:
        """A stored table by name, or the result of read-only SQL over all stored tables (as views)."""
        if self.exists(name_or_sql):
            return self.read(name_or_sql)
        self.register_views()
        # Only a query can stand inside another, so statements that change data don't parse.
        return self.spark.sql(f"SELECT * FROM (\n{name_or_sql}\n)")


def table_replace(warehouse: Warehouse, name: str, df: DataFrame) -> int:
    """Create or wholly replace stored table ``name`` with ``df``; idempotent for the same input. Returns rows."""
    return warehouse.write(name, df)
