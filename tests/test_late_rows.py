"""Late rows are booked once, into their own months, and nothing else changes."""

import os

import pytest

from booksmith.jobs import ledger
from booksmith.operators.rules import learn_rules
from booksmith.sources import monthly_store, tables


def files_under(folder):
    return {os.path.relpath(os.path.join(d, f), folder): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def as_rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_unfinished_additions_are_not_read(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    assert monthly_store.read_months(spark, store).count() == 0
    monthly_store.add_rows(tables.read_ledger(spark, sf001).limit(10), store)
    monthly_store.add_rows(tables.read_ledger(spark, sf001).limit(7), store)
    os.remove(os.path.join(store, "batch=000000000001", "_SUCCESS"))
    assert monthly_store.read_months(spark, store).count() == 10
    monthly_store.add_rows(tables.read_ledger(spark, sf001).limit(5), store)
    assert monthly_store.read_months(spark, store).count() == 15
    one_month = monthly_store.read_months(spark, store).where("month = date '2023-03-01'")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
