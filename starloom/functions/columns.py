"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and Catalyst can fold, prune and push around them. None of them fails
on odd input: a value that cannot be interpreted gives NULL, with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts the shop system writes order dates in.
ORDER_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: str | Column) -> Column:
    """The second piece of the address split at every '@'.

    'a@x.com' -> 'x.com', 'a@b@c' -> 'b', 'a@' -> '', no '@' or NULL -> NULL.
    Case and spaces are kept as delivered.
    """
    return F.get(F.split(_col(email), "@"), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def order_timestamp(text: str | Column) -> Column:
    """Parse 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' (session time zone, UTC).

    Anything else, including impossible dates such as '2023-02-30', gives NULL.
    """
    c = _col(text)
    # Each layout has a fixed width, so only the layout of that width is tried.
    expr = F.lit(None).cast("timestamp")
    for fmt in reversed(ORDER_DATE_FORMATS):
        expr = F.when(F.length(c) == len(fmt), F.try_to_timestamp(c, F.lit(fmt))).otherwise(expr)
    return expr


def year_of(ts: str | Column) -> Column:
    """Calendar year of a timestamp as an int; NULL for NULL."""
    return F.year(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def lower_status(status: str | Column) -> Column:
    """Order status compared case-insensitively: lower-cased."""
    return F.lower(_col(status))
