"""Column expressions and catalog functions shared by the jobs."""

from starloom.functions.columns import (
    email_domain,
    full_name,
    lower_status,
    month_start,
    order_timestamp,
    year_of,
)

__all__ = [
    "email_domain",
    "full_name",
    "lower_status",
    "month_start",
    "order_timestamp",
    "year_of",
]
