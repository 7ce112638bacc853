"""Erasing cancelled customers from stored tables. Names and addresses are made up for the test."""

from pathlib import Path

import pyarrow.parquet as pq

from ledgerline.params import RunParams
from ledgerline.plans import pipeline as P
from ledgerline.plans.store import TableStore
from tests.fixture import CUSTOMER_ROWS, SALES_ROWS, raw_tables

FIRST, SECOND = RunParams(run_ts="2025-01-06 06:00:00"), RunParams(run_ts="2025-01-07 06:00:00")
CUSTOMERS = [
    *CUSTOMER_ROWS,
    (" C2 ", "Bo Padded", "bo@example.test", "2020-01-01", "2024-01-01", "Cancelled"),
    ("C4", "Di Example", "bo@example.test", "2020-01-01", None, None),
    (None, "No Id", "none@example.test", "2020-01-01", None, "cancelled"),
]


def names_on_disk(folder):
    found = set()
    for file in Path(folder).rglob("*.parquet"):
        columns = set(pq.read_schema(file).names) & {"customer_name", "customer_email"}
        for column in pq.read_table(file, columns=sorted(columns)).columns if columns else ():
            found.update(column.to_pylist())
    return found


def without_time(df):
    return sorted(map(str, df.drop("load_ts", "customer_name").collect()))


def test_cancelled_customers_leave_no_name_behind(spark, scratch_dir):
    raw, store = raw_tables(spark, customers=CUSTOMERS), TableStore(spark, scratch_dir)
    P.full_build(raw, store, FIRST, run_checks=False)
    before = {name: without_time(store.read(name)) for name in P.GOLD_TABLES}
    assert "Bo Padded" in names_on_disk(scratch_dir)

    result = P.erase_cancelled_customers(store, SECOND)
    rows = sorted((r.customer_id, r.customer_name, r.customer_email, str(r.load_ts)[:10]) for r in result.customers.collect() if r.customer_name)
    assert rows == [("C1", "Ada Example", "ada@example.test", "2025-01-06"), ("C4", "Di Example", "bo@example.test", "2025-01-06")]
    gone = [r for r in result.customers.collect() if not r.customer_name]
    assert sorted(r.customer_id for r in gone) == ["C2", "C2", "C3"]
    assert all(r.customer_email is None and str(r.load_ts) == SECOND.run_ts for r in gone)
    assert result.remaining == [] and names_on_disk(scratch_dir) == {"Ada Example", "ada@example.test", "Di Example", "bo@example.test", None}
    assert {name: without_time(store.read(name)) for name in P.GOLD_TABLES} == before
    assert {r.customer_name for r in store.read("flagged_orders").collect()} == {None}

    again = P.erase_cancelled_customers(store, SECOND).customers
    assert sorted(map(str, again.collect())) == sorted(map(str, store.read("customers").collect())) and again.count() == 5
    P.full_build(raw, store, SECOND, run_checks=False)
    assert "Bo Example" not in names_on_disk(scratch_dir)


def test_versions_of_other_runs_are_named_and_kept(spark, scratch_dir):
    P.full_build(raw_tables(spark, sales=SALES_ROWS[:1]), TableStore(spark, scratch_dir), FIRST, run_checks=False)
    result = P.erase_cancelled_customers(TableStore(spark, scratch_dir), SECOND)
    assert len(result.remaining) == 3 and all(Path(path).exists() for path in result.remaining)
