"""Rescued values put back: amounts, prices and dates read from their original text.

The raw layer keeps a value that doesn't fit its column as text in ``_rescued_data``. Many
such texts are plain once the notation is known: '-12,50', '50.59 EUR' or '31/12/2024'.
The raw tables stay as they are; the curated tables get the recovered values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.common import new_lakehouse
from starloom.plans.curated import RESCUE, publish_curated
from starloom.sources import feeds

# An optional minus, digits with at most one decimal mark, and an optional currency.
_AMOUNT = r"^(-?\d+(?:[.,]\d+)?)(?: [A-Z]{3})?\z"
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4})\z"
NUMBER_FIELDS = ("total_amount", "quantity", "price")
DATE_FIELDS = ("signup_date",)


def number_from_text(text: Column) -> Column:
    """An amount in either decimal notation, with or without a currency; else NULL."""
    return F.replace(F.nullif(F.regexp_extract(text, _AMOUNT, 1), F.lit("")), F.lit(","), F.lit(".")).try_cast("double")


def date_from_text(text: Column) -> Column:
    """A real date written as DD/MM/YYYY; else NULL."""
    return F.when(text.rlike(_DAY_FIRST), F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1").try_cast("date"))


def _rescued(payload: Column) -> Column:
    return F.from_json(payload, "map<string,string>")


def rescued_values(raw: DataFrame, dataset: str) -> DataFrame:
    """One row per rescued value, with what could be recovered from it."""
    values = raw.where(F.col(RESCUE).isNotNull()).select(
        F.lit(dataset).alias("dataset"), F.col(feeds.FIRST_KEYS[dataset]).alias("record_id"),
        "_source_file", "_file_time", F.explode(_rescued(F.col(RESCUE))).alias("field", "original_text"),
    )
    text = F.col("original_text")
    return values.withColumns({
        "number_value": F.when(F.col("field").isin(*NUMBER_FIELDS), number_from_text(text)),
        "date_value": F.when(F.col("field").isin(*DATE_FIELDS), date_from_text(text)),
    })


def with_recovered(raw: DataFrame) -> DataFrame:
    """``raw`` with the NULLs of rescued values filled where they can be recovered.

    A number that its column's type doesn't hold, such as half a piece, stays NULL.
    """
    filled = {}
    for name in (*NUMBER_FIELDS, *DATE_FIELDS):
        if name in raw.columns:
            dtype, text = raw.schema[name].dataType, _rescued(F.col(RESCUE))[name]
            value = (number_from_text if name in NUMBER_FIELDS else date_from_text)(text)
            cast = value.try_cast(dtype)
            filled[name] = F.coalesce(F.col(name), F.when(cast == value, cast))
    return raw.withColumns(filled)


def rescued_values_recovered(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all curated tables with recovered values, and list every rescued value."""
    lake = new_lakehouse(spark, "recovery")
    raw = {name: feeds.read_feed(spark, folder, feed) for name, feed in feeds.FEEDS.items()}
    for name, rows in raw.items():
        publish_curated(lake, name, with_recovered(rows))
    return reduce(DataFrame.unionByName, [rescued_values(rows, name) for name, rows in raw.items()])


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
_EACH_RESCUED = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, CAST({feeds.FIRST_KEYS[name]} AS VARCHAR) AS record_id, _source_file, _file_time, "
    f"unnest(json_keys(_rescued_data)) AS field, _rescued_data FROM {feed} WHERE _rescued_data IS NOT NULL"
    for name, feed in feeds.FEEDS.items()
)
RESCUED_VALUES_RECOVERED_SQL = f"""
SELECT dataset, record_id, _source_file, _file_time, field, original_text,
       CASE WHEN field IN ('total_amount', 'quantity', 'price')
                 AND regexp_full_match(original_text, '-?[0-9]+([.,][0-9]+)?( [A-Z]{{3}})?')
            THEN CAST(replace(split_part(original_text, ' ', 1), ',', '.') AS DOUBLE) END AS number_value,
       CASE WHEN field = 'signup_date' AND regexp_full_match(original_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN CAST(try_strptime(original_text, '%d/%m/%Y') AS DATE) END AS date_value
FROM (SELECT *, json_extract_string(_rescued_data, '$."' || field || '"') AS original_text FROM ({_EACH_RESCUED}))"""
