"""Batches, values and lines that must not be lost or stop a run. All rows are made up."""

from decimal import Decimal

import pytest

from ledgerline.functions import pct, rounded_mean
from ledgerline.operators import bronze as B
from ledgerline.operators import silver as S
from ledgerline.params import RunParams
from ledgerline.plans import pipeline as PL
from ledgerline.plans.store import TableStore
from ledgerline.sources.raw import SALES_COLUMNS
from ledgerline.streaming.sales_ingest import CHANGES, FEED_SCHEMA, SalesStream, start_sales_stream
from tests.fixture import SALES_ROWS, frame, raw_tables

P1 = RunParams(run_ts="2025-01-06 06:00:00")
P2 = RunParams(run_ts="2025-01-07 06:00:00")


def order(number, amount, sequence):
    return (number, "P1", "C1", "2024-03-01", amount, "1", "paypal", "0", "0", "2024-03-01 10:00:00", None, sequence)


def test_two_batches_at_one_run_time_both_arrive(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    PL.full_build(raw_tables(spark), store, P1, run_checks=False)
    for number in ("N1", "N2"):
        PL.merge_sales(frame(spark, [(number,) + SALES_ROWS[0][1:]], SALES_COLUMNS), store, P2)
    assert {"N1", "N2"} <= {r.order_id for r in store.read("sales_fact").collect()}
    with pytest.raises(ValueError, match="loaded after"):
        PL.merge_sales(frame(spark, [("N3",) + SALES_ROWS[0][1:]], SALES_COLUMNS), store, P1)


def test_batch_committed_during_compaction_stays(spark, scratch_dir):
    table = SalesStream(spark, scratch_dir)
    table.apply_batch(spark.createDataFrame([order("O1", "1.00", 1)], FEED_SCHEMA), 0, stream_id="a")
    stage = table.store.stage

    def stage_while_streaming(name, df, cluster_by=()):
        staged = stage(name, df, cluster_by)
        if name != CHANGES and name.endswith("base"):
            table.store.stage = stage
            table.apply_batch(spark.createDataFrame([order("O2", "2.00", 2)], FEED_SCHEMA), 1, stream_id="a")
        return staged

    table.store.stage = stage_while_streaming
    table.compact()
    assert {r.order_id for r in table.current().collect()} == {"O1", "O2"}


def test_new_checkpoint_on_the_same_table_loses_nothing(spark, scratch_dir):
    for number, sequence in (("O1", 1), ("O2", 2)):
        spark.createDataFrame([order(number, "5.00", sequence)], FEED_SCHEMA).write.parquet(f"{scratch_dir}/in{sequence}")
        start_sales_stream(spark, f"{scratch_dir}/in{sequence}", f"{scratch_dir}/table", f"{scratch_dir}/checkpoint{sequence}").awaitTermination()
    assert {r.order_id for r in SalesStream(spark, f"{scratch_dir}/table").current().collect()} == {"O1", "O2"}


def test_day_without_readable_amount_has_no_revenue(spark, scratch_dir):
    table = SalesStream(spark, scratch_dir)
    for batch, amount in enumerate(("5.00", "abc")):
        table.apply_batch(spark.createDataFrame([order("O1", amount, batch)], FEED_SCHEMA), batch, stream_id="a")
    assert [(r.total_revenue, r.total_orders) for r in table.daily_totals().collect()] == [(None, 1)]


def test_oversized_amounts_do_not_stop_a_run(spark):
    row = ("O1", "P1", "C1", "2024-03-01", "9999999999999999.99", "1", "paypal", "-0.1", "0", None)
    assert S.silver_sales_fact(B.bronze(frame(spark, [row], SALES_COLUMNS), P1), P1).first().net_order_amount is None
    sums = spark.sql("SELECT 2000000000000000000.00BD AS part, 4000000000000000000.00BD AS whole")
    assert sums.select(pct("part", "whole"), rounded_mean("part", "whole")).first()[:] == (Decimal("50.00"), Decimal("0.50"))
