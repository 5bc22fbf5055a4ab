"""Erasure and recovery of values in stored tables. All people and values are made up for the tests."""

import glob

import pyarrow.parquet as pq
from starloom.plans.recovery import with_recovered

SCHEMA = ("customer_id string, first_name string, last_name string, email string, phone string, region_id string, "
          "signup_date date, _source_file string, _file_time timestamp, _rescued_data string")


def test_recovered_values_fill_only_what_their_column_holds(spark):
    rows = [(None, None, '{"total_amount":"-12,50","quantity":"1,5"}'), (None, None, '{"total_amount":"12,5 euro","quantity":"3"}'),
            (7.0, 2, None), (None, None, "not json"), (None, None, '{"total_amount":"50.59 EUR"}')]
    raw = spark.createDataFrame(rows, "total_amount double, quantity int, _rescued_data string")
    got = [(r.total_amount, r.quantity) for r in with_recovered(raw).collect()]
    assert got == [(-12.5, None), (None, 3), (7.0, 2), (None, None), (50.59, None)]
