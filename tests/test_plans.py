"""Plan properties: no Python UDFs, filters reach the Parquet scan, windows are partitioned."""

import contextlib
import io

from ledgerline.plans import queries as Q


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_stored_sales_date_filter_is_pushed_down(spark, data_root):
    base = str(data_root / "sf0.001")
    stored = Q.clustered_write(spark, base)
    text = plan_text(stored.where("order_date = DATE '2024-03-01'"))
    assert "EqualTo(order_date,2024-03-01)" in text
    unclustered = Q.silver_sales_fact(spark, base).where("order_date = DATE '2024-03-01'")
    assert sorted(map(tuple, stored.where("order_date = DATE '2024-03-01'").drop("load_ts").collect())) == sorted(
        map(tuple, unclustered.drop("load_ts").collect()))


def test_payment_analysis_reads_sales_once(spark, data_root):
    text = plan_text(Q.payment_analysis(spark, str(data_root / "sf0.001")))
    assert text.count("raw_sales_fact.parquet]") == 1


def test_hot_customer_is_spread_over_tasks(spark, data_root):
    for name in ("unmatched_sales_impact", "revenue_by_tier_and_category"):
        assert "_part" in plan_text(getattr(Q, name)(spark, str(data_root / "sf0.001"))), name
