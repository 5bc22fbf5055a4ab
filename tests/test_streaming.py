"""Checkpointed streams stopped and restarted between arrivals of files (orders made
up for the tests)."""

import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starloom.plans.common import new_lakehouse
from starloom.streaming import file_stream, running_counts, upsert_stream

SCHEMA = "order_id string, status string, _file_time timestamp"


def _land(folder: str, n: int, rows: list[tuple]) -> None:
    when = datetime(2024, 1, n, tzinfo=timezone.utc)
    table = pa.table({
        "order_id": [r[0] for r in rows],
        "status": [r[1] for r in rows],
        "_file_time": pa.array([when] * len(rows), pa.timestamp("us", tz="UTC")),
    })
    path = os.path.join(folder, f"f{n:02d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_upsert_stream_survives_restart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = new_lakehouse(spark, "test")
    _land(folder, 1, [("o1", "placed"), ("o2", "placed")])
    _land(folder, 2, [("o1", "shipped")])
    upsert_stream(lake, file_stream(spark, folder, SCHEMA, 1), "silver", "current", ["order_id"], "_file_time", "status")
    _land(folder, 3, [("o2", "cancelled"), ("o3", "placed"), ("o3", "placed")])
    upsert_stream(lake, file_stream(spark, folder, SCHEMA, 1), "silver", "current", ["order_id"], "_file_time", "status")
    got = {r.order_id: r.status for r in lake.read("silver", "current").collect()}
    assert got == {"o1": "shipped", "o2": "cancelled", "o3": "placed"}
    # A run with nothing new changes nothing.
    upsert_stream(lake, file_stream(spark, folder, SCHEMA, 1), "silver", "current", ["order_id"], "_file_time", "status")
    assert lake.read("silver", "current").count() == 3


def test_running_counts_do_not_double_count_after_restart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = new_lakehouse(spark, "test")

    def run():
        rows = file_stream(spark, folder, SCHEMA, 1)
        counts = rows.groupBy("status").agg(F.count("order_id").alias("n"))
        running_counts(lake, counts, "gold", "status_counts")

    _land(folder, 1, [("o1", "placed"), ("o2", None)])
    run()
    _land(folder, 2, [("o3", "placed")])
    run()
    run()
    got = {r.status: r.n for r in lake.read("gold", "status_counts").collect()}
    assert got == {"placed": 2, None: 1}


def test_stage_counts_rule_failures_while_streaming(spark):
    from starloom.operators.quality import PRODUCT_RULES
    from starloom.streaming import stage_validated

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = new_lakehouse(spark, "test")
    rows = [("P1", "pen"), (None, "ink"), ("P3", None), (None, None)]
    for i, row in enumerate(rows, start=1):
        when = datetime(2024, 1, i, tzinfo=timezone.utc)
        path = os.path.join(folder, f"p{i}.parquet")
        pq.write_table(pa.table({"product_id": [row[0]], "product_name": [row[1]]},
                                schema=pa.schema([("product_id", pa.string()), ("product_name", pa.string())])),
                       path)
        os.utime(path, (when.timestamp(), when.timestamp()))
    schema = "product_id string, product_name string"
    totals = stage_validated(lake, file_stream(spark, folder, schema, 2), PRODUCT_RULES, "stage")
    assert totals == {"_rows": 4, "rule1": 2, "rule2": 2, "_dropped": 3}
    assert [r.product_id for r in lake.read("gold", "stage").collect()] == ["P1"]
    again = stage_validated(lake, file_stream(spark, folder, schema, 2), PRODUCT_RULES, "stage")
    assert again == {} and lake.read("gold", "stage").count() == 1
