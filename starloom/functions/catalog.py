"""Functions registered in the session catalog for SQL use.

* ``discount_func(p_price DOUBLE) RETURNS DOUBLE``: a SQL function, inlined by the
  analyser, so it costs nothing over writing the expression.
* ``upper_func(p_brand STRING) RETURNS STRING``: a Python function, vectorised with
  Arrow (one call per batch, not per row), with full Unicode case mapping.
* ``tablefunc(p_year DOUBLE) RETURNS TABLE(order_id STRING, year DOUBLE)``: a SQL
  table function over the order fact; filters on its argument reach the scan.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Share of the list price a discounted product sells for.
DISCOUNT_FACTOR = "0.90"


def register_discount_func(spark: SparkSession) -> None:
    """Register ``discount_func``: the price a 10% discount leaves, unrounded."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION discount_func(p_price DOUBLE) "
        f"RETURNS DOUBLE RETURN p_price * {DISCOUNT_FACTOR}"
    )


@F.pandas_udf(StringType())
def _upper(brands: pd.Series) -> pd.Series:
    # str.upper applies full Unicode case mapping ('ß' -> 'SS'); NULL stays NULL.
    return brands.str.upper()


def register_upper_func(spark: SparkSession) -> None:
    """Register ``upper_func``: a brand upper-cased with full Unicode case mapping."""
    spark.udf.register("upper_func", _upper)


def register_orders_for_year(spark: SparkSession, fact_table: str) -> None:
    """Register ``tablefunc`` over ``fact_table``; call it after the fact exists."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION tablefunc(p_year DOUBLE) "
        "RETURNS TABLE(order_id STRING, year DOUBLE) "
        f"RETURN SELECT order_id, CAST(year AS DOUBLE) AS year FROM {fact_table} "
        "WHERE year = p_year"
    )
