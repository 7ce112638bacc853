"""The hand-worked fixture: silver typing, flags and every gold report at default parameters."""

from decimal import Decimal as D

import pytest

from ledgerline.operators import gold as G
from ledgerline.params import RunParams
from ledgerline.plans import layers as L
from tests.fixture import CATEGORY_ROWS, SALES_ROWS, raw_tables

P = RunParams(run_ts="2025-01-06 06:00:00")


@pytest.fixture(scope="module")
def silver(spark):
    return L.silver_layer(L.bronze_layer(raw_tables(spark), P), P)


@pytest.fixture(scope="module")
def enriched(silver):
    return L.enriched_view(silver)


def by_id(df, key="order_id"):
    return {r[key]: r for r in df.collect()}


def test_silver_sales_typing_and_flags(silver):
    rows = by_id(silver.sales)
    assert set(rows) == {"O1", "O2", "O3", "O4", "O5"}
    o1 = rows["O1"]
    assert o1.order_day_of_week == 0
    assert o1.order_sk == "00594a175ce5a58f286d91ca0a6f15a2"
    expected = {
        "O1": (D("70.00"), D("30.00"), D("50.000000"), False, False, False, False),
        "O2": (D("138.00"), D("62.00"), None, False, True, True, False),
        "O3": (D("300.00"), D("0.00"), None, True, True, False, True),
        "O4": (D("810.00"), D("90.00"), D("300.000000"), False, False, False, False),
        "O5": (D("50.00"), D("0.00"), D("50.000000"), True, False, False, False),
    }
    for oid, (net, disc, unit, was_null, zero, hi_d, hi_s) in expected.items():
        r = rows[oid]
        assert (r.net_order_amount, r.discount_amount, r.unit_price) == (net, disc, unit), oid
        assert (r.discount_was_null, r.is_zero_quantity, r.is_high_discount, r.is_high_shipping) == (
            was_null, zero, hi_d, hi_s), oid
    assert rows["O2"].payment_method == "paypal"


def test_product_category_key(silver):
    row = silver.product_category.first()
    assert row.product_category_sk == "4a5795317682ec5d6534bf44fc03094d"


def test_revenue_by_category_monthly(enriched):
    rows = {(r.category_name, r.order_month.month): r for r in G.revenue_by_category_monthly(enriched, P).collect()}
    assert [rows[("Books", m)].total_revenue for m in (1, 2, 3, 4)] == [D("100.00"), D("200.00"), D("300.00"),
                                                                      D("900.00")]
    assert [rows[("Books", m)].total_units_sold for m in (1, 2, 3, 4)] == [2, 0, None, 3]
    assert rows[("Unknown", 4)].total_revenue == D("50.00")


def test_revenue_edge_cases(enriched):
    rows = G.revenue_edge_cases(enriched, P).collect()
    assert len(rows) == 5
    assert all(r.pct_orders_by_payment == D("100.00") and r.pct_revenue_by_payment == D("100.00") for r in rows)
    zero = {r.order_month.month: r.zero_quantity_orders for r in rows if r.category_name == "Books"}
    assert zero == {1: 0, 2: 1, 3: 0, 4: 0}


def test_customer_segments(enriched, silver):
    rows = {r.customer_id: r for r in G.customer_segments(enriched, silver.customers, P).collect()}
    assert (rows["C1"].total_purchase_amount, rows["C1"].total_orders, rows["C1"].customer_tier) == (
        D("1000.00"), 2, "High Value")
    assert (rows["C2"].total_purchase_amount, rows["C2"].customer_tier) == (D("500.00"), "Medium Value")
    assert (rows["C3"].total_purchase_amount, rows["C3"].total_orders, rows["C3"].customer_tier) == (
        D("0.00"), 0, "Low Value")
    assert "C9" not in rows


def test_payment_analysis(enriched):
    rows = {r.payment_method: r for r in G.payment_analysis(enriched, P).collect()}
    assert (rows["debit_card"].total_revenue, rows["debit_card"].pct_of_total_revenue,
            rows["debit_card"].pct_of_total_orders) == (D("900.00"), D("58.06"), D("20.00"))
    assert (rows["paypal"].pct_of_total_revenue, rows["paypal"].pct_of_total_orders) == (D("32.26"), D("40.00"))
    assert rows["credit_card"].pct_of_total_revenue == D("6.45")
    assert rows["bank_transfer"].pct_of_total_revenue == D("3.23")


def test_flagged_orders(enriched):
    assert sorted(r.order_id for r in G.flagged_orders(enriched, P).collect()) == ["O2", "O3"]


def test_seasonal_patterns(enriched):
    rows = [r for r in G.seasonal_patterns(enriched, P).collect() if r.category_name == "Books"]
    rows.sort(key=lambda r: r.order_month)
    assert [r.quarterly_revenue for r in rows] == [D("600.00")] * 3 + [D("900.00")]
    assert [r.qoq_growth_pct for r in rows] == [None, D("0.00"), D("0.00"), D("50.00")]
    assert rows[0].is_worst_month and rows[3].is_best_month
    assert rows[0].avg_monthly_revenue == D("375.00")
    assert rows[0].coefficient_of_variation == pytest.approx(95.84)
    unknown = [r for r in G.seasonal_patterns(enriched, P).collect() if r.category_name == "Unknown"]
    assert len(unknown) == 1 and unknown[0].is_best_month and unknown[0].is_worst_month
    assert unknown[0].qoq_growth_pct is None and unknown[0].coefficient_of_variation is None


def test_daily_revenue(enriched):
    rows = {str(r.order_date): r for r in G.daily_revenue(enriched, P).collect()}
    assert len(rows) == 4
    day = rows["2024-04-01"]
    assert (day.total_revenue, day.total_orders, day.avg_order_value) == (D("950.00"), 2, D("475.00"))


def test_reversed_window_is_rejected_before_any_job(enriched):
    with pytest.raises(ValueError):
        G.daily_revenue(enriched, P.with_window("2024-12-31", "2024-01-01"))


def test_impossible_date_is_kept_in_monthly_but_not_daily(spark):
    sales = SALES_ROWS + [("O7", "P1", "C1", "2024-02-30", "10.00", "1", "paypal", "0", "0", None)]
    silver = L.silver_layer(L.bronze_layer(raw_tables(spark, sales=sales), P), P)
    enriched = L.enriched_view(silver)
    months = [r.order_month for r in G.revenue_by_category_monthly(enriched, P).collect()]
    assert None in months
    assert all(r.order_month is not None for r in G.revenue_edge_cases(enriched, P).collect())
    assert all(r.order_month is not None for r in G.seasonal_patterns(enriched, P).collect())


def test_padded_customer_counts_in_segments_only(spark):
    sales = SALES_ROWS + [("O8", "P1", " C1", "2024-05-01", "10.00", "1", "paypal", "0", "0", None)]
    silver = L.silver_layer(L.bronze_layer(raw_tables(spark, sales=sales), P), P)
    enriched = L.enriched_view(silver)
    o8 = [r for r in enriched.collect() if r.order_id == "O8"][0]
    assert o8.customer_name is None
    seg = {r.customer_id: r for r in G.customer_segments(enriched, silver.customers, P).collect()}
    assert seg["C1"].total_purchase_amount == D("1010.00")


def test_recategorised_product_doubles_revenue_not_orders(spark):
    second = (("P1", "CAT2") + CATEGORY_ROWS[0][2:],)
    silver = L.silver_layer(L.bronze_layer(raw_tables(spark, categories=CATEGORY_ROWS + list(second)), P), P)
    enriched = L.enriched_view(silver)
    rows = {r.payment_method: r for r in G.payment_analysis(enriched, P).collect()}
    assert rows["debit_card"].total_revenue == D("1800.00")
    assert rows["debit_card"].total_orders == 1
