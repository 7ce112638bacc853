"""Merges, the table store and the CSV line parser."""

import pytest
from ledgerline.operators import silver as S
from ledgerline.operators import bronze as B
from ledgerline.params import RunParams
from ledgerline.plans import layers as L
from ledgerline.plans import pipeline as PL
from ledgerline.plans.store import TableStore
from tests.fixture import SALES_ROWS, frame, raw_tables
from ledgerline.sources.raw import SALES_COLUMNS

P1 = RunParams(run_ts="2025-01-06 06:00:00")
P2 = RunParams(run_ts="2025-01-07 06:00:00")


def typed(spark, rows, params, extra=False):
    return S.silver_sales_fact(B.bronze(frame(spark, rows, SALES_COLUMNS), params), params, keep_extra_columns=extra)


def test_store_commits_atomically(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace({"t": spark.range(3)})
    staged = store.stage("t", spark.range(10))
    assert store.read("t").count() == 3
    store.commit([staged])
    assert store.read("t").count() == 10
    assert store.read("t", as_of_commit=1).count() == 3


def test_two_runs_equal_one_merge(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    raw = raw_tables(spark)
    PL.full_build(raw, store, P1, run_checks=False)
    batch = frame(spark, [("O1",) + SALES_ROWS[0][1:4] + ("111.00",) + SALES_ROWS[0][5:]], SALES_COLUMNS)
    first = PL.merge_sales(batch, store, P2)
    second = PL.merge_sales(batch, store, P2)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert store.read("sales_fact").count() == 5


def test_full_build_reports_tables_and_checks(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    result = PL.full_build(raw_tables(spark), store, P1)
    counts = {r.table_name: r.row_count for r in result.tables.collect()}
    assert counts["sales_fact"] == 5 and counts["daily_revenue"] == 4 and len(counts) == 11
    checks = result.checks.collect()
    assert len(checks) == 153
    status = {(r.table_name, r.column_name, r.check_name): r.status for r in checks}
    assert status[("raw_sales_fact", "order_id", "not_null")] == "fail"
    assert status[("sales_fact", "order_id", "unique")] == "pass"
