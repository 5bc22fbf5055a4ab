"""Shared settings of the retail jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from starloom.session import configure, fresh_workspace
from starloom.sources.tables import Lakehouse

# Instant that splits the feed history into an early and a late load.
DEFAULT_CUTOFF = "2024-01-01 00:00:00"
# Load times used when the feed history is replayed: the early load runs at the
# cutoff, and a full load runs after the last delivery (deliveries end 2026-01-31).
EARLY_LOAD_TIME = "2024-01-01 00:00:00"
FULL_LOAD_TIME = "2026-02-01 00:00:00"
# The buyer id the shop writes when it does not know the customer.
UNKNOWN_CUSTOMER = "unknown"


def new_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """A fresh table store for one run, below the session's checkpoint folder."""
    configure(spark)
    tag = uuid.uuid4().hex[:10]
    return Lakehouse(spark, fresh_workspace(spark, label), namespace=f"{label}_{tag}")
