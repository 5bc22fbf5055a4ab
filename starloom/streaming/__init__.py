"""Structured Streaming jobs: validated stage, type-2 fold, current-state upsert and
running domain counts.

Every job runs with a checkpoint and ``trigger(availableNow=True)``: it takes what
has arrived since the last run, in micro-batches, and stops. A restart resumes after
the last committed batch; the batch writers are idempotent, so a batch replayed
after a failure before its commit changes nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from starloom.operators.dedup import latest_per_key
from starloom.operators.merge import upsert_if_newer
from starloom.operators.quality import expect_all_or_drop, observe_failures, passes
from starloom.operators.scd import END, START, fold_changes, scd2_history
from starloom.sources.tables import Lakehouse


# Hash buckets of the key that partition a type-2 history table.
HISTORY_BUCKET = "_key_bucket"
HISTORY_BUCKETS = 16


def key_bucket(keys: list[str], buckets: int):
    """Partition bucket of a row: a hash of its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType | str, files_per_batch: int
) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder`` (any depth), oldest file
    first, whole files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


class _BatchCounts(StreamingQueryListener):
    """Observed counts of every micro-batch, however many there are."""

    def __init__(self, metrics: str):
        self._metrics = metrics
        self._batches: dict[tuple[str, int], dict[str, int]] = {}
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        row = event.progress.observedMetrics.get(self._metrics)
        if row is not None:  # a batch that is reported twice counts once
            self._batches[str(event.progress.runId), event.progress.batchId] = row.asDict()

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def totals(self, query: StreamingQuery, wait: float = 60.0) -> dict[str, int]:
        """Sums over the batches of ``query``, which has ended; events arrive a little later."""
        run = str(query.runId)
        with self._news:
            if not self._news.wait_for(lambda: run in self._ended, wait):
                raise TimeoutError("the stream's last metrics did not arrive")
        out: dict[str, int] = {}
        for (owner, _), row in self._batches.items():
            for name, value in row.items() if owner == run else ():
                out[name] = out.get(name, 0) + int(value or 0)
        return out


# validated stage -----------------------------------------------------------------------
def stage_validated(
    lake: Lakehouse,
    rows: DataFrame,
    rules: dict[str, str],
    table: str,
    metrics: str = "rule_failures",
) -> dict[str, int]:
    """Append the rows passing every rule to a stage table (a Parquet file sink).

    Columns that ``rows`` has gained since the last run become part of the table, NULL in
    the rows stored before, and a column that became wider is read as the wider type.
    Returns the failures per rule (and ``_dropped``, ``_rows``) counted while
    streaming, summed over this run's micro-batches.
    """
    path = lake.base("gold", table)
    observed = observe_failures(rows, rules, metrics)
    counts = _BatchCounts(metrics)
    rows.sparkSession.streams.addListener(counts)
    query = _run(
        expect_all_or_drop(observed, rules)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", lake.path("gold", table, "_checkpoint_stage"))
        .trigger(availableNow=True)
        .start()
    )
    totals = counts.totals(query)
    rows.sparkSession.streams.removeListener(counts)
    now = rows.schema
    before = lake.read("gold", table).schema.fields if lake.exists("gold", table) else []
    lake.register("gold", table, path, schema=T.StructType(now.fields + [f for f in before if f.name not in now.names]))
    return totals


def log_rule_failures(
    lake: Lakehouse, rows: DataFrame, rules: dict[str, str], table: str,
    delivery: tuple[str, str] = ("_source_file", "_file_time"),
) -> StreamingQuery:
    """Keep a lasting log of how many rows of each delivery each rule checked and failed.

    Each micro-batch writes its counts to a partition of its own, which a batch that is
    repeated after a failure replaces. :func:`rule_failure_log` reads the log.
    """
    path = lake.base("gold", table)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        named = {f"_failed{i}": F.count_if(~passes(rule)) for i, rule in enumerate(rules.values())}
        counts = batch.groupBy(F.col(delivery[0]).alias("source_file"), F.col(delivery[1]).alias("file_time")).agg(
            F.count(F.lit(1)).alias("checked_rows"), *[failed.alias(name) for name, failed in named.items()]
        )
        per_rule = [F.struct(F.lit(rule).alias("rule"), F.col(name).alias("failed_rows")) for rule, name in zip(rules, named)]
        log = counts.select(F.lit(batch_id).alias("batch"), "source_file", "file_time", "checked_rows", F.inline(F.array(*per_rule)))
        log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)

    return _run(
        rows.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", lake.path("gold", table, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def rule_failure_log(lake: Lakehouse, table: str) -> DataFrame:
    """One row per delivery and rule; a delivery that came in several batches is added up."""
    log = lake.spark.read.parquet(lake.base("gold", table))
    return log.groupBy("source_file", "file_time", "rule").agg(
        F.sum("checked_rows").alias("checked_rows"), F.sum("failed_rows").alias("failed_rows")
    )


def stage_stream(spark: SparkSession, lake: Lakehouse, table: str, files_per_batch: int) -> DataFrame:
    """Appended rows of a stage table, with all columns that it has by now (the file sink's
    log lists only committed files, and nothing is ever rewritten there)."""
    path = lake.base("gold", table)
    return (
        spark.readStream.schema(lake.read("gold", table).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_view(rows: DataFrame, name: str) -> DataFrame:
    """Name a stream for SQL without storing it; returns the stream read by that name."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


# type-2 fold ---------------------------------------------------------------------------
def declare_history(
    lake: Lakehouse,
    table: str,
    stage_schema: T.StructType,
    sequence_col: str,
    bucket_col: str = HISTORY_BUCKET,
) -> None:
    """Create the empty history target (partitioned by key bucket) if it does not exist."""
    seq_type = stage_schema[sequence_col].dataType
    fields = list(stage_schema.fields) + [
        T.StructField(START, seq_type), T.StructField(END, seq_type),
        T.StructField(bucket_col, T.IntegerType()),
    ]
    lake.declare(T.StructType(fields), "gold", table, [bucket_col])


def fold_history_stream(
    lake: Lakehouse,
    changes: DataFrame,
    table: str,
    keys: list[str],
    sequence_col: str,
    arrival_col: str,
    checkpoint_name: str = "_checkpoint_history",
    bucket_col: str = HISTORY_BUCKET,
    buckets: int = HISTORY_BUCKETS,
) -> StreamingQuery:
    """Fold every micro-batch of change rows into the type-2 history ``table``.

    Rows with a NULL sequence value are set aside. Only the keys present in a batch
    are re-linked, so late versions close the interval before them. The history is
    partitioned by a hash bucket of the key and a batch rewrites only the buckets
    of the keys it carries.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(sequence_col).isNotNull())
        if rows.isEmpty():
            return
        rows = rows.withColumn(bucket_col, key_bucket(keys, buckets))
        lake.upsert(
            rows, "gold", table, keys, bucket_col,
            lambda current, src: fold_changes(
                current, src, keys, sequence_col, arrival_col=arrival_col, extra_cols=[bucket_col]
            ),
            first=lambda src: scd2_history(src, keys, sequence_col, arrival_col=arrival_col),
            key_partitioned=True,
        )

    return _run(
        changes.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", lake.path("gold", table, checkpoint_name))
        .trigger(availableNow=True)
        .start()
    )


# current-state upsert --------------------------------------------------------------------
def upsert_stream(
    lake: Lakehouse,
    rows: DataFrame,
    layer: str,
    table: str,
    keys: list[str],
    order_col: str,
    partition_col: str,
) -> StreamingQuery:
    """Keep ``table`` at the latest row per key: each micro-batch is upserted, and a
    stored row is replaced only by one with an equal or later ``order_col``. The table
    is partitioned by ``partition_col`` and a batch rewrites only the partitions it
    touches."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        lake.upsert(
            batch, layer, table, keys, partition_col,
            lambda current, src: upsert_if_newer(current, src, keys, order_col),
            first=lambda src: latest_per_key(src, keys, order_col),
        )

    return _run(
        rows.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", lake.path(layer, table, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


# running aggregate ----------------------------------------------------------------------
def running_counts(lake: Lakehouse, counts: DataFrame, layer: str, table: str) -> StreamingQuery:
    """Maintain a streaming aggregate's full result as a table.

    The running counts live in the query's checkpointed state, so a restart resumes
    without counting anything twice; each micro-batch publishes the complete result.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lake.write(batch, layer, table)

    return _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", lake.path(layer, table, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
