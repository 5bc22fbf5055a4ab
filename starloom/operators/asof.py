"""As-of join: attach to each left row the right row valid at the left row's time.

For versioned data (a type-2 history), the matching version of a key at time t is the
one with the greatest start at or before t. Instead of joining every left row with
every version of its key and filtering (all pairs within a key), the two sides are
merged into one ordered stream per key and each left row takes the latest version
start seen so far, via a range-partitioned prefix scan. The version's columns are
then fetched with an equi-join on (key, start), which is unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.scan import prefix_before


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_start: str,
    right_cols: list[str],
    *,
    prefix: str = "asof_",
    partitions: int | None = None,
) -> DataFrame:
    """Left rows with the columns of the right row whose ``right_start`` is the
    greatest at or before ``left_time`` (same key); NULL when none.

    ``right`` must be unique on (key, right_start). Left rows with a NULL key or
    time get NULLs. The right row's own end is not needed: the next start is
    greater than ``left_time`` by construction.
    """
    left_cols = left.columns
    tagged_left = left.select(
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
        F.col(key).alias("_k"),
        F.col(left_time).cast("timestamp").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_start"),
        # Left rows at one instant may be many identical copies; a seeded random
        # tie-break spreads them over range partitions (their order is irrelevant,
        # and the scan pins where each row went).
        F.rand(7).alias("_tie"),
    )
    starts = right.select(
        F.lit(None).cast(tagged_left.schema["_left"].dataType).alias("_left"),
        F.col(key).alias("_k"),
        F.col(right_start).cast("timestamp").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(right_start).cast("timestamp").alias("_start"),
        F.lit(0.0).alias("_tie"),
    ).filter(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    stream = tagged_left.unionByName(starts, allowMissingColumns=False)
    # Versions sort before left rows at the same instant, so a version starting
    # exactly at the left time matches. Left rows without key or time never match.
    scanned = prefix_before(
        stream,
        ["_k"],
        [F.col("_t").asc_nulls_first(), F.col("_kind").asc(), F.col("_tie").asc()],
        {"_match": ("max", "_start")},
        partitions,
    ).filter(F.col("_kind") == 1)
    matched = scanned.select(
        "_left",
        F.when(F.col("_k").isNotNull() & F.col("_t").isNotNull(), F.col("_match")).alias("_match"),
        "_k",
    )
    versions = right.select(
        F.col(key).alias("_rk"),
        F.col(right_start).cast("timestamp").alias("_rs"),
        *[F.col(c).alias(f"{prefix}{c}") for c in right_cols],
    )
    on = reduce(
        lambda a, b: a & b,
        [matched["_k"] == versions["_rk"], matched["_match"] == versions["_rs"]],
    )
    joined = matched.join(versions, on, "left")
    return joined.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols],
        *[F.col(f"{prefix}{c}") for c in right_cols],
    )
