"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Partitions that a shuffle begins with, before small ones are joined.
FIRST_PARTITIONS = 256


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Timestamps in the feeds are UTC and every date rule (years, months, calendar
    days) is stated in UTC, so the session time zone is pinned. ANSI mode stays as
    the session has it: the cleaning code uses ``try_*`` functions and never
    depends on non-ANSI casts.

    Tasks stay small however large the tables are: each reads 32 MB of a table at most, as
    its rows take ten times that in memory while they are dealt out. Shuffles begin with many
    partitions, which adaptive execution joins up to 16 MB, and a hot key's partition is
    split early. Rows are not sorted before they go to the few folders of a partitioned table.
    Tables are written with Zstandard, which takes less disk than the default.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32m")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(FIRST_PARTITIONS, default_partitions(spark))))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "64")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def filter_before_joins(spark: SparkSession) -> SparkSession:
    """Let Spark drop rows without a partner before it shuffles them for a join.

    It does so by a Bloom filter of the keys on the smaller, filtered side. By default it only
    does for scans of 10 GB and more. The filter takes 8 MB at most, enough for some five million keys.
    """
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold", "1g")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.expectedNumItems", "4000000")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.numBits", "67108864")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that materialise intermediate results or keep tables write below it, so
    the data survives the loss of any executor. The setting is read from the
    session; it is an error to run without one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return root.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str = "run") -> str:
    """A new, empty folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/starloom-{label}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    """Partition count for explicit range partitioning: the shuffle setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
