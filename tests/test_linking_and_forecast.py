"""Groups of linked records, and demand forecasts, with worked values. All rows are made up."""

import datetime as dt
import random

from ledgerline.operators.linking import linked_customer_accounts, smallest_reachable
from ledgerline.operators.purchasing import product_demand_forecast
from ledgerline.params import RunParams
from ledgerline.plans import queries as Q


def settle(df):
    return df.checkpoint()


def test_chains_stars_and_rings_end_in_their_smallest_value(spark):
    chain = [(f"a{i:03}", f"a{i + 1:03}") for i in range(60)]
    links = chain + [("c9", f"b{i}") for i in range(5)] + [("d1", "d2"), ("d2", "d3"), ("d3", "d1"), ("e", "e")]
    random.Random(2).shuffle(links)
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "x string, y string"), settle).collect()}
    want = {f"a{i:03}": "a000" for i in range(61)} | {x: "b0" for x in ("c9", "b0", "b1", "b2", "b3", "b4")} | {x: "d1" for x in ("d1", "d2", "d3")}
    assert got == want


def test_accounts_that_share_addresses_are_tiered_together(spark):
    customers = [("C1", "a@x.test"), ("C2", "a@x.test"), ("C2", "b@x.test"), ("C3", "b@x.test"), ("C4", ""), ("C5", ""), ("C6", None), ("C6", None)]
    customers = spark.createDataFrame(customers, "customer_id string, customer_email string")
    sales = spark.createDataFrame([("C1", "o1", 600), ("C3", "o1", 300), ("C3", "o2", 100), ("C4", "o3", 500), ("C9", "o4", 9)], "customer_id string, order_sk string, order_amount int")
    got = linked_customer_accounts(customers, sales.withColumn("order_amount", sales.order_amount.cast("decimal(18,2)")), RunParams(), settle)
    assert {r[0]: (*r[1:4], int(r[4]), r[5]) for r in got.collect()} == {
        "C1": ("C1", 3, 2, 1000, "High Value"), "C2": ("C1", 3, 2, 1000, "High Value"), "C3": ("C1", 3, 2, 1000, "High Value"),
        "C4": ("C4", 1, 1, 500, "Medium Value"), "C5": ("C5", 1, 0, 0, "Low Value"), "C6": ("C6", 1, 0, 0, "Low Value"),
    }


def test_forecast_follows_last_year_and_recent_shares(spark):
    d = dt.date
    rows = [("A", d(2023, 11, 1), 10), ("A", d(2023, 12, 1), 20), ("A", d(2024, 11, 1), 30), ("B", d(2024, 11, 1), 10), ("C", d(2024, 12, 1), 5), ("B", d(2024, 12, 1), 7), (None, d(2024, 11, 1), 99), ("D", d(2024, 11, 1), None)]
    sales = spark.createDataFrame([(p, m, m, q) for p, m, q in rows], "product_id string, order_date date, order_month date, order_quantity long")
    got = {(r[0], r[1].month): (round(r[2], 6), r[3]) for r in product_demand_forecast(sales, [d(2024, 12, 1), d(2025, 1, 1)], d(2025, 1, 6)).collect()}
    # December: 40 units in November, doubled as a year ago; A has 50 of the 60 units of the last twelve months.
    assert {k: v for k, v in got.items() if k[1] == 12} == {("A", 12): (66.666667, 0), ("B", 12): (13.333333, 7), ("D", 12): (0.0, 0)}
    assert {k[0] for k in got if k[1] == 1} == {"A", "B", "C", "D"} and all(v[1] is None for k, v in got.items() if k[1] == 1)


def test_forecast_beats_repeating_the_month_before(spark, data_root):
    base = str(data_root / "sf0.01")
    test = Q.product_demand_forecast(spark, base).where("forecast_month = '2024-12-01'")
    november = Q.silver_sales_fact(spark, base).where("order_month = '2024-11-01'").groupBy("product_id").agg({"order_quantity": "sum"})
    error = test.join(november, "product_id", "left").selectExpr(
        "sum(abs(forecast_units - actual_units))", "sum(abs(coalesce(`sum(order_quantity)`, 0) - actual_units))"
    ).first()
    assert error[0] <= 0.9 * error[1]
