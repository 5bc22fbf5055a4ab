"""Ranking within groups: dense rank, rank, row number and top-k.

These are the results of ``dense_rank``, ``rank`` and ``row_number`` over
``Window.partitionBy(group).orderBy(desc(value))`` with NULL values last, but the
work is never gathered per group:

* ranks depend only on the distinct (group, value) pairs and their row counts, so
  they are computed on that much smaller "ties" table with a range-partitioned
  prefix scan and joined back;
* row numbers collapse exact copies first (a group of copies may be huge) into chunks,
  deal these by ranges, and number them within their partition, with ranks if wanted;
  a few totals carry the counts on to the next partition;
* top-k keeps per hashed bucket only the values that can still be in the top k,
  then ranks those few candidates per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.dedup import collapse_copies
from starloom.operators.scan import PID, border_groups, pin_range_partitions, prefix_before, range_sort
from starloom.session import default_partitions

# Copies of one row are expanded in chunks of this many rows per task.
EXPANSION_CHUNK = 100_000


def _value_order(value_col: str, descending: bool) -> Column:
    c = F.col(value_col)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols],
        *[F.col(c) for c in right.columns if c not in cols],
    )
    on = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, on, how).drop(*[f"_r_{c}" for c in cols])


def tie_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Distinct (group, value) pairs with ``_rows``, ``_rank`` and ``_dense``.

    ``_rank`` is 1 plus the number of rows of the group ordered before the value,
    ``_dense`` is 1 plus the number of distinct values before it. NULL values
    come last and tie with each other.
    """
    group_cols = list(group_cols)
    ties = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_rows"))
    scanned = prefix_before(
        ties,
        group_cols,
        [_value_order(value_col, descending)],
        {"_rows_before": ("sum", "_rows"), "_values_before": ("count", "_rows")},
        partitions,
    )
    return scanned.select(
        *group_cols,
        value_col,
        "_rows",
        (F.coalesce(F.col("_rows_before"), F.lit(0)) + 1).cast("int").alias("_rank"),
        (F.col("_values_before") + 1).cast("int").alias("_dense"),
    )


def add_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    dense_col: str | None = "flag",
    rank_col: str | None = "rank_flag",
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add dense rank and/or rank of ``value_col`` within ``group_cols`` to every row."""
    ranks = tie_ranks(df, group_cols, value_col, descending=descending, partitions=partitions)
    keep = [*group_cols, value_col]
    if dense_col:
        keep.append(F.col("_dense").alias(dense_col))
    if rank_col:
        keep.append(F.col("_rank").alias(rank_col))
    return _null_safe_join(df, ranks.select(*keep), [*group_cols, value_col], "left")


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    row_col: str = "row_flag",
    dense_col: str | None = None,
    rank_col: str | None = None,
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add a unique position 1..n within each group, ordered by ``value_col``.

    Rows with equal values are ordered by their other columns, so the numbering is
    the same on every run; exact copies are interchangeable. Optionally the dense
    rank and rank are added from the same pass.
    """
    group_cols = list(group_cols)
    cols = df.columns
    others = [c for c in cols if c not in group_cols and c != value_col]
    by_value = _value_order(value_col, descending)
    order = [by_value, *[F.col(c).asc_nulls_first() for c in others], F.col("_chunk").asc()]
    # Copies of one row are counted, in chunks that no task minds turning into rows again.
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / EXPANSION_CHUNK))
    counted = collapse_copies(df, "_copies").withColumn("_chunk", F.explode(chunks)).withColumn(
        "_copies", F.least(F.lit(EXPANSION_CHUNK), F.col("_copies") - F.col("_chunk") * EXPANSION_CHUNK)
    )
    pinned = pin_range_partitions(counted, range_sort(group_cols, order), partitions)

    # Within a partition: rows before each row, rows before its value, and values up to its own.
    part = Window.partitionBy(PID, *group_cols)
    before = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same_value = part.orderBy(by_value).rangeBetween(Window.currentRow, Window.currentRow)
    local = pinned.withColumn("_row", F.coalesce(F.sum("_copies").over(before), F.lit(0))).withColumns(
        {"_tie": F.min("_row").over(same_value), "_value": F.dense_rank().over(part.orderBy(by_value))}
    )
    joined = _join_on_segments(local, _earlier_partitions(local, group_cols, value_col), group_cols)

    rows_before = F.coalesce("_rows_before", F.lit(0))
    rank = F.when(F.col("_continued") & (F.col("_value") == 1), F.col("_tie_start")).otherwise(rows_before + F.col("_tie"))
    ranks = {dense_col: F.col("_value") + F.coalesce("_values_before", F.lit(0)), rank_col: rank + 1}
    extra = [column.cast("int").alias(name) for name, column in ranks.items() if name]
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    numbered = joined.select(*cols, *extra, (rows_before + F.col("_row")).alias("_start"), copy.alias("_copy"))
    return numbered.select(
        *cols, *[c for c in (dense_col, rank_col) if c], (F.col("_start") + F.col("_copy")).cast("int").alias(row_col)
    )


def _earlier_partitions(local: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """What the groups at the ends of each partition need to know of the partitions before.

    ``_rows_before`` and ``_values_before`` count rows and distinct values there. A value may go
    on from the partition before (``_continued``); its first row then comes after ``_tie_start``
    others.
    """
    segments = border_groups(local, group_cols).groupBy(PID, *group_cols).agg(
        F.sum("_copies").alias("_rows"), F.max("_value").alias("_values"), F.max("_tie").alias("_last_tie"),
        F.min_by(value_col, "_value").alias("_first_value"), F.max_by(value_col, "_value").alias("_last_value"),
    )
    here = Window.partitionBy(*group_cols).orderBy(PID)
    earlier, so_far = (here.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    goes_on = F.lag(F.lit(True), 1, False).over(here) & F.col("_first_value").eqNullSafe(F.lag("_last_value").over(here))
    placed = segments.withColumns(
        {"_continued": goes_on, "_rows_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0))}
    )
    starts_here = ~F.col("_continued") | (F.col("_values") > 1)  # the last value, that is
    last_start = F.when(starts_here, F.col("_rows_before") + F.col("_last_tie"))
    return placed.withColumn("_last_start", last_start).select(
        PID, *group_cols, "_continued", "_rows_before",
        (F.coalesce(F.sum("_values").over(earlier), F.lit(0)) - F.sum(F.col("_continued").cast("int")).over(so_far)).alias("_values_before"),
        F.last("_last_start", ignorenulls=True).over(earlier).alias("_tie_start"),
    )


def _join_on_segments(local: DataFrame, carried: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join what ``carried`` knows of a partition's first and last group; it has two rows per partition at most."""
    keys = [PID, *group_cols]
    other = carried.withColumnsRenamed({c: f"_c_{c}" for c in keys})
    on = reduce(lambda a, b: a & b, [local[c].eqNullSafe(other[f"_c_{c}"]) for c in keys])
    return local.join(F.broadcast(other), on, "left")


def keep_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    *,
    rank_col: str,
    dense: bool = True,
    descending: bool = True,
) -> DataFrame:
    """Rows of ``df`` whose value ranks within the top k of its group, with the rank.

    Rows are dealt into buckets first. A row in the top k of its group is also in the top
    k of its bucket, so the final rank sees only each bucket's best rows. Whole rows are
    carried along; nothing is joined back on the value.
    """
    order = _value_order(value_col, descending)
    rank = F.dense_rank if dense else F.rank
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(default_partitions(df.sparkSession)))
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(order)
    candidates = df.withColumn("_bucket", bucket).withColumn("_local", rank().over(in_bucket)).filter(F.col("_local") <= k)
    in_group = Window.partitionBy(*group_cols).orderBy(order)
    return candidates.drop("_bucket", "_local").withColumn(rank_col, rank().over(in_group)).filter(F.col(rank_col) <= k)
