"""Deduplication by aggregation.

"Keep the latest row per key" is written as ``max(struct(order, ...))`` per key, an
aggregate that Spark combines on the map side: a hot key is reduced to one row per
map task before the shuffle, instead of shipping all its rows to one task as a
``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per distinct key: the row with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns in table order, so
    the choice is deterministic; exact copies collapse to one row. NULL keys form a
    group of their own. Columns keep their order and types. ``order_col`` may be one of
    the keys, and then only the remaining columns decide.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    rest = [*([] if order_col in keys else [order_col]), *rest]
    if not rest:
        return df.distinct()
    packed = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_latest.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def collapse_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """Distinct rows (NULL equal to NULL) with the number of exact copies of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Fail when two rows share a key; used before an upsert without an order."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{what} holds more than one row for some key {list(keys)}")
