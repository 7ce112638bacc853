"""Reports count orders with one row and orders with several rows alike."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import RunParams
from ledgerline.operators import gold as G


def _sales(spark):
    # Orders made up for the test: o1 has two rows with different methods, o2 two equal rows, o3 and o4 one each.
    day = dt.date(2024, 5, 1)
    rows = [("o1", "paypal", 1, 10), ("o1", "credit_card", 0, 20), ("o2", "paypal", 0, 5), ("o2", "paypal", 0, 5), ("o3", "paypal", 0, 7), ("o4", None, 2, None)]
    return spark.createDataFrame(
        [(sk, "C1", day, day, "Toys", method, n, amount and Decimal(amount)) for sk, method, n, amount in rows],
        "order_sk string, customer_id string, order_date date, order_month date, category_name string, payment_method string, order_quantity int, order_amount decimal(18,2)",
    )


def test_orders_are_counted_once_per_group(spark):
    sales, params = _sales(spark), RunParams()
    for rows in (sales, G.mark_repeated_orders(sales).localCheckpoint()):
        assert [r.total_orders for r in G.revenue_by_category_monthly(rows, params).collect()] == [4]
        assert [r.total_orders for r in G.daily_revenue(rows, params).collect()] == [4]
        assert [r.total_orders for r in G.seasonal_patterns(rows, params).collect()] == [4]
        assert [r.total_orders for r in G.customer_totals(rows).collect()] == [4]
        payments = {r.payment_method: (r.total_orders, r.pct_of_total_orders) for r in G.payment_analysis(rows, params).collect()}
        assert payments == {"paypal": (3, 75), "credit_card": (1, 25), None: (1, 25)}
        cases = {r.payment_method: (r.orders_by_method, r.zero_quantity_orders) for r in G.revenue_edge_cases(rows, params).collect()}
        assert cases == {"paypal": (3, 2), "credit_card": (1, 1), None: (1, 0)}


def test_reports_of_marked_sales_shuffle_groups_only(spark):
    day = dt.date(2024, 5, 1)
    sales = spark.range(0, 20000, 1, 4).select(
        F.concat(F.lit("o"), "id").alias("order_sk"), F.lit(day).alias("order_month"), F.lit("Toys").alias("category_name"),
        F.lit(1).alias("order_quantity"), F.lit(1).cast("decimal(18,2)").alias("order_amount"),
    )
    marked = G.mark_repeated_orders(sales).localCheckpoint()
    groups = G._per_order(marked, ["order_month", "category_name"], rev=F.sum("order_amount")).collect()
    assert [(g.order_sk, g.single_orders, g.rev) for g in groups] == [(None, 20000, 20000)]
