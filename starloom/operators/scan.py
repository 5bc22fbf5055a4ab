"""Ordered scans that survive hot keys.

A window such as ``Window.partitionBy("year").orderBy("amount")`` sends every row of
one year to one task. With five years of orders, or one corporate account holding a
large share of all rows, that task holds a fifth or a third of the table. The
functions here compute the same ordered quantities without such a task:

1. the rows are range-partitioned on (group, order), so a large group is spread over
   many partitions of bounded size, and the partition id is pinned by a reliable
   checkpoint (range bounds are sampled and may differ between evaluations);
2. each partition computes its local answer with a window over (partition, group),
   which is bounded by the partition size;
3. only the first and the last group of a partition can go on in another one. A table
   with at most two rows per partition carries their totals or boundary rows across, and
   is broadcast: its size does not depend on the number of groups or rows.

The sort key must order the rows of a group totally (make it unique per group, for
example by collapsing exact copies first); ties are then broken by position only,
which is what the callers want.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import default_partitions

PID = "_scan_pid"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    conds = [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def range_sort(group_cols: Sequence[str], order_exprs: Sequence[Column]) -> list[Column]:
    """The sort that the scans range-partition on: groups first, then the order."""
    return [F.col(g).asc_nulls_first() for g in group_cols] + list(order_exprs)


def pin_range_partitions(
    df: DataFrame, sort_exprs: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on ``sort_exprs`` and pin each row's partition id.

    The result is checkpointed to the session's checkpoint folder, so later
    passes over it see the same partition of every row, and lost executors do not
    force the range sampling to be redone.
    """
    n = partitions or default_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *sort_exprs).withColumn(PID, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def border_groups(pinned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The rows of each partition's first and last group."""
    if not group_cols:
        return pinned
    group = F.struct(*group_cols)
    ends = pinned.groupBy(F.col(PID).alias("_end_pid")).agg(F.min(group).alias("_end_low"), F.max(group).alias("_end_high"))
    at_end = group.eqNullSafe(F.col("_end_low")) | group.eqNullSafe(F.col("_end_high"))
    return pinned.join(F.broadcast(ends), (pinned[PID] == ends["_end_pid"]) & at_end, "left_semi")


def prefix_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_exprs: Sequence[Column],
    aggregates: dict[str, tuple[str, Column | str]],
    partitions: int | None = None,
    *,
    already_pinned: bool = False,
) -> DataFrame:
    """Add, per output name, an aggregate over the rows of the group strictly before.

    ``aggregates`` maps an output column to ``(kind, value)`` with kind one of
    ``sum``, ``count``, ``min`` or ``max``. ``count`` counts rows and ignores the
    value. The result is NULL when no row comes before (0 for ``count``). With
    ``already_pinned`` the input comes from :func:`pin_range_partitions` on the same
    sort (group columns ascending, NULL first, then ``order_exprs``).
    """
    group_cols = list(group_cols)
    sort = range_sort(group_cols, order_exprs)
    pinned = df if already_pinned else pin_range_partitions(df, sort, partitions)

    seg_win = Window.partitionBy(PID, *group_cols).orderBy(*order_exprs)
    before = seg_win.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {}
    seg_aggs = []
    for name, (kind, value) in aggregates.items():
        v = F.lit(1) if kind == "count" else (F.col(value) if isinstance(value, str) else value)
        fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[kind]
        local_cols[f"_loc_{name}"] = fn(v).over(before)
        seg_aggs.append(fn(v).alias(f"_seg_{name}"))
    local = pinned.withColumns(local_cols)

    segments = border_groups(pinned, group_cols).groupBy(PID, *group_cols).agg(*seg_aggs)
    carry_win = (
        Window.partitionBy(*group_cols).orderBy(PID)
        if group_cols
        else Window.orderBy(PID)
    ).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {}
    for name, (kind, _) in aggregates.items():
        combine = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[kind]
        carry_cols[f"_car_{name}"] = combine(F.col(f"_seg_{name}")).over(carry_win)
    carry = segments.withColumns(carry_cols).select(
        F.col(PID).alias(f"_c_{PID}"),
        *[F.col(g).alias(f"_c_{g}") for g in group_cols],
        *[F.col(f"_car_{n}") for n in aggregates],
    )

    on = local[PID] == carry[f"_c_{PID}"]
    if group_cols:
        on = on & _null_safe_on(local, carry, group_cols, "_c_")
    joined = local.join(F.broadcast(carry), on, "left")

    out = {}
    for name, (kind, _) in aggregates.items():
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        if kind in ("sum", "count"):
            val = F.when(loc.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
            )
            if kind == "count":
                val = F.coalesce(val, F.lit(0)).cast("bigint")
        elif kind == "min":
            val = F.least(loc, car)
        else:
            val = F.greatest(loc, car)
        out[name] = val
    result = joined.withColumns(out)
    drop = [PID, f"_c_{PID}", *[f"_c_{g}" for g in group_cols]]
    drop += [f"_loc_{n}" for n in aggregates] + [f"_car_{n}" for n in aggregates]
    return result.drop(*drop)


def neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add the previous and next row's values within each group, ascending by
    ``order_cols`` (which must be unique within a group).

    For every value column ``c`` the result has ``prev_c`` and ``next_c``, plus the
    booleans ``has_prev`` and ``has_next`` (a neighbour's value may itself be NULL).
    Only the local window shuffles the rows; each segment's first and last rows
    come from one map-side-combined aggregate.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    value_cols = list(value_cols)
    order_exprs = [F.col(c).asc_nulls_first() for c in order_cols]
    sort = [F.col(g).asc_nulls_first() for g in group_cols] + order_exprs
    pinned = pin_range_partitions(df, sort, partitions)

    seg_win = Window.partitionBy(PID, *group_cols).orderBy(*order_exprs)
    local = pinned.withColumns(
        {
            **{f"_lp_{c}": F.lag(c).over(seg_win) for c in value_cols},
            **{f"_ln_{c}": F.lead(c).over(seg_win) for c in value_cols},
            "_lp": F.lag(F.lit(True), 1, False).over(seg_win),
            "_ln": F.lead(F.lit(True), 1, False).over(seg_win),
        }
    )

    # Per segment at a border: first and last row (structs order by the order columns first).
    packed = F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(f"v_{c}") for c in value_cols],
    )
    ends = border_groups(pinned, group_cols).groupBy(PID, *group_cols).agg(
        F.min(packed).alias("_first"), F.max(packed).alias("_last")
    )
    order_seg = (
        Window.partitionBy(*group_cols).orderBy(PID) if group_cols else Window.orderBy(PID)
    )
    carry = ends.select(
        F.col(PID).alias(f"_c_{PID}"),
        *[F.col(g).alias(f"_c_{g}") for g in group_cols],
        F.lag("_last").over(order_seg).alias("_c_prev"),
        F.lead("_first").over(order_seg).alias("_c_next"),
    )

    on = local[PID] == carry[f"_c_{PID}"]
    if group_cols:
        on = on & _null_safe_on(local, carry, group_cols, "_c_")
    joined = local.join(F.broadcast(carry), on, "left")
    out = {
        "has_prev": F.col("_lp") | F.col("_c_prev").isNotNull(),
        "has_next": F.col("_ln") | F.col("_c_next").isNotNull(),
    }
    for c in value_cols:
        out[f"prev_{c}"] = F.when(F.col("_lp"), F.col(f"_lp_{c}")).otherwise(F.col(f"_c_prev.v_{c}"))
        out[f"next_{c}"] = F.when(F.col("_ln"), F.col(f"_ln_{c}")).otherwise(F.col(f"_c_next.v_{c}"))
    result = joined.withColumns(out)
    drop = [PID, f"_c_{PID}", "_c_prev", "_c_next", "_lp", "_ln"]
    drop += [f"_c_{g}" for g in group_cols]
    for c in value_cols:
        drop += [f"_lp_{c}", f"_ln_{c}"]
    return result.drop(*drop)
