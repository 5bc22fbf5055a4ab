"""Year-wise rankings of the curated orders by amount, highest first.

The three classic rankings are reusable, chainable steps whose group and order
columns are arguments, so ``df.transform(dense_rank_step(...))`` composes. They
never gather a whole year in one task; see :mod:`starloom.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ranking import add_ranks, add_row_numbers, keep_top_k
from starloom.plans.curated import clean_orders
from starloom.session import configure
from starloom.sources import feeds

Step = Callable[[DataFrame], DataFrame]


def dense_rank_step(group: Sequence[str] = ("year",), order: str = "total_amount",
                    name: str = "flag") -> Step:
    """Ties share a rank, no gaps (dense_rank)."""
    return lambda df: add_ranks(df, list(group), order, dense_col=name, rank_col=None).select(
        *df.columns, name
    )


def rank_step(group: Sequence[str] = ("year",), order: str = "total_amount",
              name: str = "rank_flag") -> Step:
    """Ties share a rank, gaps follow (rank)."""
    return lambda df: add_ranks(df, list(group), order, dense_col=None, rank_col=name).select(
        *df.columns, name
    )


def row_number_step(group: Sequence[str] = ("year",), order: str = "total_amount",
                    name: str = "row_flag") -> Step:
    """A unique position per row (row_number), stable across runs."""
    return lambda df: add_row_numbers(df, list(group), order, row_col=name)


def all_ranks_step(group: Sequence[str] = ("year",), order: str = "total_amount") -> Step:
    """All three rankings from one numbering pass."""
    return lambda df: add_row_numbers(
        df, list(group), order, row_col="row_flag", dense_col="flag", rank_col="rank_flag"
    )


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return clean_orders(feeds.orders(spark, folder))


def orders_dense_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every curated order row with ``flag``: its dense amount rank within its year."""
    return _orders(spark, folder).transform(dense_rank_step())


def orders_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every curated order row with ``rank_flag``: its amount rank (with gaps) in its year."""
    return _orders(spark, folder).transform(rank_step())


def orders_row_number_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every curated order row with ``row_flag``: a unique, stable position in its year."""
    return _orders(spark, folder).transform(row_number_step())


def orders_all_ranks_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every curated order row with all three year-wise amount rankings."""
    return _orders(spark, folder).transform(all_ranks_step())


def top_orders_per_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Order rows carrying the k highest distinct amounts of their year, ties kept."""
    rows = _orders(spark, folder).filter(
        F.col("year").isNotNull() & F.col("total_amount").isNotNull()
    )
    top = keep_top_k(rows, ["year"], "total_amount", k, rank_col="flag", dense=True)
    return top.select("year", "order_id", "customer_id", "total_amount", "flag")


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
def _ranked_orders_sql(fn: str, name: str) -> str:
    from starloom.plans.curated import CURATED_ORDERS_SQL

    return (
        f"SELECT *, CAST({fn}() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) "
        f"AS INTEGER) AS {name} FROM ({CURATED_ORDERS_SQL})"
    )


ORDERS_DENSE_RANK_BY_YEAR_SQL = _ranked_orders_sql("dense_rank", "flag")
ORDERS_RANK_BY_YEAR_SQL = _ranked_orders_sql("rank", "rank_flag")
TOP_ORDERS_PER_YEAR_SQL = f"""
SELECT year, order_id, customer_id, total_amount, flag FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_amount DESC) AS INTEGER) AS flag
  FROM ({_ranked_orders_sql('dense_rank', '_unused')})
  WHERE year IS NOT NULL AND total_amount IS NOT NULL)
WHERE flag <= 3"""
