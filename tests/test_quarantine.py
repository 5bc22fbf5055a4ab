"""Splitting orders into passing and quarantined ones. Orders here are made up for the tests."""

from datetime import datetime

from starloom.plans import audits
from starloom.sources.tables import Lakehouse


def test_orders_are_checked_once_for_both_tables(spark, tmp_path, monkeypatch):
    now = datetime(2024, 1, 1)
    rows = [("1", "C", "P", "2024-01-01", 5.0, now), ("2", None, "P", "2024-01-01", 5.0, now), ("2", None, "P", "2024-01-01", 5.0, now)]
    spark.createDataFrame(
        rows, "order_id string, customer_id string, product_id string, order_date string, total_amount double, _file_time timestamp"
    ).write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([("C",), ("C",)], "customer_id string").write.parquet(f"{tmp_path}/customer_feed.parquet")
    spark.createDataFrame([("P",)], "product_id string").write.parquet(f"{tmp_path}/product_feed.parquet")
    plans, written, write = [], {}, Lakehouse.write

    def spy(lake, df, layer, table, *args, **kw):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        written[table] = write(lake, df, layer, table, *args, **kw)
        return written[table]

    monkeypatch.setattr(Lakehouse, "write", spy)
    quarantined = audits.orders_quarantine(spark, str(tmp_path))
    assert [(r.order_id, r.reasons) for r in quarantined.collect()] == [("2", ["unknown_customer"])] * 2
    assert [r.order_id for r in written["orders_passed"].collect()] == ["1"]
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
