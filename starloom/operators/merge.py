"""Upserts (merge without delete) as DataFrame operations.

``target`` rows whose key matches a ``source`` row are replaced by it, unmatched
source rows are inserted and target-only rows stay. Keys match null-safely by
default, so a row with a NULL key component is matched again on the next load
instead of being inserted twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import assert_unique, latest_per_key


def _key_match(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool):
    src = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys])
    conds = [
        target[k].eqNullSafe(src[f"_src_{k}"]) if null_safe else target[k] == src[f"_src_{k}"]
        for k in keys
    ]
    return src, reduce(lambda a, b: a & b, conds)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    order_col: str | None = None,
    null_safe: bool = True,
    check_unique: bool = True,
) -> DataFrame:
    """The target after merging ``source`` on ``keys``: update all, insert all.

    With ``order_col``, the source is first cut to its latest row per key;
    without it, a source with repeated keys is ambiguous and rejected. A column that only
    one side has is kept, and NULL in the rows of the other.
    """
    keys = list(keys)
    if order_col:
        source = latest_per_key(source, keys, order_col)
    elif check_unique:
        assert_unique(source, keys)
    src_keys, on = _key_match(target, source, keys, null_safe)
    kept = target.join(src_keys, on, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def upsert_if_newer(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge where a stored row is replaced only by a row with an equal or later
    ``order_col``; replayed or late older rows change nothing.

    A column that only one side has is kept, and NULL in the rows of the other.
    """
    keys = list(keys)
    both = target.withColumn("_from_source", F.lit(0)).unionByName(
        source.withColumn("_from_source", F.lit(1)), allowMissingColumns=True
    )
    cols = [c for c in both.columns if c != "_from_source"]
    rest = [c for c in cols if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), F.col("_from_source"), *[F.col(c) for c in rest])
    merged = both.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return merged.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order_col, *rest]]).select(*cols)
