"""Named Parquet tables in layers (raw, curated, star schema) under one root folder.

A table that is written whole goes to a new folder ``<root>/<layer>/<table>/vNNNNNN``, and
the catalog name is then pointed at it. So a job may read a table and write its next
state, and a failed write leaves the one before in force. A session whose catalog is new
finds the newest folder that Spark finished and registers it, so that a restart is not
mistaken for a first load.

An upsert rewrites only the partitions it changes, by Spark's dynamic partition overwrite.
That replaces one partition after the other, so the merged rows are first stored beside
the table. If the overwrite is interrupted, the next use of the table repeats it from there.

One job at a time may write a table, and readers should not run while it is upserted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")
# Spark marks a folder as complete after a write; with this option it does not.
_UNMARKED = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


class Lakehouse:
    """Table store: one database per layer, ``<namespace>_<layer>``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "retail"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    # names and places -----------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def base(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def path(self, layer: str, table: str, sub: str) -> str:
        """A working folder that belongs to a table (checkpoints, landing, ...)."""
        return f"{self.base(layer, table)}/{sub}"

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
            f"LOCATION '{self.root}/{layer}/_database'"
        )

    def _files(self, pattern: str) -> list[str]:
        """Paths that match a pattern, on any file system that Spark can use."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().toString() for status in found or [])

    def current_location(self, layer: str, table: str) -> str | None:
        """The folder of the table's newest complete version."""
        done = self._files(f"{self.base(layer, table)}/v*/_SUCCESS")
        return done[-1].rsplit("/", 1)[0] if done else None

    # catalog --------------------------------------------------------------------
    def register(
        self, layer: str, table: str, location: str, partition_by: Sequence[str] = (),
        schema: T.StructType | None = None,
    ) -> None:
        """Name the files at ``location``; re-point the name if it exists elsewhere.

        The entry gets ``schema``, or what Spark reads from the files without one. An
        entry that exists is dropped and made afresh (the table is external: its files
        stay), so columns that are new in this version are part of it.
        """
        self.ensure_database(layer)
        name = self.name(layer, table)
        if schema is None:
            schema = self.spark.read.parquet(location).schema
        fields = [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({cols}) USING PARQUET{partitioned} LOCATION '{location}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(name)

    def exists(self, layer: str, table: str, partition_by: Sequence[str] = ()) -> bool:
        """Whether the table exists, registering it from storage after a restart."""
        location = self.current_location(layer, table)
        if location is None:
            return self.spark.catalog.tableExists(self.name(layer, table))
        unfinished = self._unfinished(layer, table)
        if unfinished:
            self._publish(location, partition_by, unfinished)
        if unfinished or not self.spark.catalog.tableExists(self.name(layer, table)):
            # A partitioned table has empty files with all columns beside its partitions.
            columns = f"{location}/*.parquet" if partition_by else location
            schema = self.spark.read.option("mergeSchema", "true").parquet(columns).schema
            self.register(layer, table, location, partition_by, schema)
        if unfinished:
            self._mark_published(unfinished)
        return True

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    # writes ---------------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the table."""
        begun = self._files(f"{self.base(layer, table)}/v*")
        version = int(begun[-1].rsplit("/v", 1)[1]) + 1 if begun else 1
        location = f"{self.base(layer, table)}/v{version:06d}"
        if partition_by:
            # The columns first, so that the folder is complete only once the rows are there.
            df.limit(0).write.option(*_UNMARKED).parquet(location)
            df.write.mode("append").partitionBy(*partition_by).parquet(location)
        else:
            df.write.parquet(location)
        self.register(layer, table, location, partition_by, df.schema)
        return self.read(layer, table)

    def clear_old_versions(self, layer: str, table: str) -> None:
        """Leave rows only in the newest version of a table, so that no older copy keeps them."""
        current = self.current_location(layer, table)
        for folder in self._files(f"{self.base(layer, table)}/v*"):
            if folder != current:
                self.spark.range(0).write.mode("overwrite").option(*_UNMARKED).parquet(folder)

    def overwrite(self, df: DataFrame, layer: str, table: str, **kw) -> DataFrame:
        """Overwrite, as the curated jobs do each run."""
        return self.write(df, layer, table, **kw)

    def declare(
        self, schema: T.StructType, layer: str, table: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with ``schema`` if it does not exist yet."""
        if not self.exists(layer, table, partition_by):
            self.write(self.spark.createDataFrame([], schema), layer, table, partition_by)

    @contextmanager
    def set_aside(self, df: DataFrame, layer: str, table: str) -> Iterator[DataFrame]:
        """``df`` stored beside a table for as long as it is needed, so that its rows are computed once.

        For rows that take joins or aggregates to make: an upsert looks at them several times.
        """
        folder = self.path(layer, table, f"incoming-{uuid.uuid4().hex[:12]}")
        try:
            df.write.parquet(folder)
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            self._delete(folder)

    def _delete(self, folder: str) -> None:
        """Delete a folder that this run has written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def upsert(
        self,
        source: DataFrame,
        layer: str,
        table: str,
        keys: Sequence[str],
        partition_col: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        first: Callable[[DataFrame], DataFrame] | None = None,
        key_partitioned: bool = False,
    ) -> DataFrame:
        """Merge ``source`` into a table partitioned by ``partition_col``, rewriting
        only the partitions the merge touches.

        Touched partitions are those of the incoming rows and those where rows with
        the incoming keys are stored now (a row may move to another partition); the
        files of all others stay. ``merge(current, source)`` computes the new contents of
        the touched partitions, and may add columns; ``first(source)`` the first contents
        when the table does not exist yet (the source as it is by default). A merge that
        changes a column's type, such as from int to double, rewrites the whole table once.

        With ``key_partitioned`` the partition is a function of the key, rows never move,
        and the stored table is not searched for the incoming keys. The values of
        ``partition_col`` pass through the driver, so it must have few of them, such as
        years or hash buckets.
        """
        keys = list(keys)
        if not self.exists(layer, table, [partition_col]):
            initial = first(source) if first else source
            return self.write(initial, layer, table, partition_by=[partition_col])
        target = self.read(layer, table)
        landing = source.select(partition_col)
        if not key_partitioned:
            incoming = source.select(*[F.col(k).alias(f"_in_{k}") for k in keys])
            on = reduce(
                lambda a, b: a & b, [target[k].eqNullSafe(incoming[f"_in_{k}"]) for k in keys]
            )
            landing = landing.union(target.join(incoming, on, "left_semi").select(partition_col))
        touched = [r[0] for r in landing.distinct().collect()]
        if not touched:
            return target
        inside = _among(partition_col, touched)
        merged = merge(target.filter(inside), source)
        before = {f.name: f.dataType for f in target.schema.fields}
        if any(before.get(f.name, f.dataType) != f.dataType for f in merged.schema.fields):
            whole = target.filter(~inside).unionByName(merged, allowMissingColumns=True)
            return self.write(whole, layer, table, partition_by=[partition_col])

        changes = f"{self.base(layer, table)}/changes-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(f"{changes}/rows")
        left = {r[0] for r in self.spark.read.parquet(f"{changes}/rows").select(partition_col).distinct().collect()}
        emptied = _among(partition_col, [v for v in touched if v not in left])
        folder = F.regexp_replace(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/[^/]*$", "")
        target.filter(emptied).select(folder.alias("folder")).distinct().write.parquet(f"{changes}/emptied")
        location = self.current_location(layer, table)
        columns = list(target.schema.fields) + [f for f in merged.schema.fields if f.name not in before]
        self._publish(location, [partition_col], changes)
        self.register(layer, table, location, [partition_col], T.StructType(columns))
        self._mark_published(changes)
        self._delete(f"{changes}/rows")  # written above, and no longer needed
        return self.read(layer, table)

    def _unfinished(self, layer: str, table: str) -> str | None:
        """The stored changes of an upsert that was interrupted while it replaced partitions."""
        folder = lambda path, parts: path.rsplit("/", parts)[0]
        base = f"{self.base(layer, table)}/changes-*"
        begun = {folder(p, 2) for p in self._files(f"{base}/emptied/_SUCCESS")}
        begun -= {folder(p, 2) for p in self._files(f"{base}/published/_SUCCESS")}
        return begun.pop() if begun else None

    def _publish(self, location: str, partition_by: Sequence[str], changes: str) -> None:
        """Replace the partitions that an upsert changed by its stored rows; may be repeated."""
        rows = self.spark.read.parquet(f"{changes}/rows")
        rows.limit(0).write.mode("append").parquet(location)  # tells of new columns
        replace = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replace.partitionBy(*partition_by).parquet(location)
        for emptied in self.spark.read.parquet(f"{changes}/emptied").collect():
            rows.limit(0).drop(*partition_by).write.mode("overwrite").parquet(emptied.folder)

    def _mark_published(self, changes: str) -> None:
        self.spark.range(0).write.mode("overwrite").parquet(f"{changes}/published")


def _among(column: str, values: Sequence) -> Column:
    """Whether ``column`` holds one of ``values``, NULL included."""
    return reduce(lambda a, b: a | b, [F.col(column).eqNullSafe(F.lit(v)) for v in values], F.lit(False))
