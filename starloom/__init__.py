"""starloom: raw retail feeds to an analytics-ready star schema on Apache Spark.

The library turns landing files into three layers of Parquet tables:

* raw (bronze): every landing file ingested exactly once, schema drift admitted and
  values that do not fit their column kept as JSON in ``_rescued_data``;
* curated (silver): cleaned, typed and derived columns;
* star schema (gold): a type-1 customer dimension with dense surrogate keys, a type-2
  product history and an upserted order fact.

Every step is a DataFrame -> DataFrame function, so jobs compose and Catalyst sees
the whole plan. Ordered work that could meet a hot key (one customer, year or
product holding a large share of the rows) runs as range-partitioned scans rather
than single-key windows; see :mod:`starloom.operators.scan`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
