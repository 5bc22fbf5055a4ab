"""Dense, deterministic surrogate keys.

New keys are ``base + position`` where position runs 1..n over the new natural keys
in ascending binary order, so the same input always gets the same keys and there
are no gaps. The numbering is a range-partitioned prefix count (see
:mod:`starloom.operators.scan`), never a single-task global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.scan import prefix_before


def max_key(dimension: DataFrame, key_col: str) -> Column:
    """Aggregate expression for the highest key issued in ``dimension``; 0 when empty."""
    return F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")


def assign_keys(
    df: DataFrame,
    natural_key: str,
    key_col: str,
    base: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Give each row (one per natural key) the key ``base + rank of natural_key``.

    ``base`` is the current maximum key, an int (see :func:`max_key`) or a column.
    """
    numbered = prefix_before(
        df,
        [],
        [F.col(natural_key).asc_nulls_first()],
        {"_before": ("count", natural_key)},
        partitions,
    )
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    return numbered.withColumn(
        key_col, (base_col + F.col("_before") + 1).cast("bigint")
    ).drop("_before")
