"""Expected values of the further reports, worked out by hand on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators import analytics as A

JAN = dt.date(2024, 1, 1)


def table(spark, columns, *rows):
    return spark.createDataFrame(list(rows), columns)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revenue_by_tier_and_category(spark):
    sales = table(spark, "customer_id string, category_name string, order_sk string, order_amount decimal(18,2)",
                  ("C1", "Books", "o1", D(10)), ("C1", "Books", "o1", D(10)), ("C2", "Books", "o2", D(5)),
                  ("C2", "Toys", "o2", None), ("C9", "Books", "o3", D(1)), (None, "Books", "o4", D(1)))
    segments = table(spark, "customer_id string, customer_tier string",
                     ("C1", "Low Value"), ("C1", "High Value"), ("C2", "Low Value"), (None, "High Value"))
    assert rows_of(A.revenue_by_tier_and_category(sales, segments)) == [
        ("High Value", "Books", D("20.00"), 1, 1), ("Low Value", "Books", D("5.00"), 1, 1), ("Low Value", "Toys", None, 1, 1)]


def test_flagged_share_by_category_month(spark):
    sales = table(spark, "order_month date, category_name string, order_sk string, order_amount decimal(18,2), is_flagged_for_review boolean",
                  (JAN, "Books", "o1", D(10), True), (JAN, "Books", "o1", D(3), False), (JAN, "Books", "o2", D(5), None),
                  (JAN, "Toys", "o3", D(4), False), (None, "Toys", "o4", D(4), True))
    assert rows_of(A.flagged_share_by_category_month(sales)) == [
        (JAN, "Books", 2, 1, D("50.00"), D("10.00")), (JAN, "Toys", 1, 0, D("0.00"), D("0.00"))]


def test_unmatched_sales_impact(spark):
    sales = table(spark, "order_month date, order_sk string, product_sk string, customer_sk string, order_amount decimal(18,2)",
                  (JAN, "o1", "p1", "c1", D(10)), (JAN, "o2", "p9", "c1", D(20)), (JAN, "o3", "p1", "c9", D(30)),
                  (JAN, "o3", "p1", "c9", D(30)))
    products = table(spark, "product_sk string", ("p1",), ("p1",))
    customers = table(spark, "customer_sk string", ("c1",), ("c1",))
    assert rows_of(A.unmatched_sales_impact(sales, products, products, customers)) == [(JAN, 3, 1, 1, 1, D("80.00"))]


def test_recategorised_revenue_inflation(spark):
    sales = table(spark, "product_sk string, order_sk string, order_amount decimal(18,2)",
                  ("p1", "o1", D(10)), ("p1", "o2", None), ("p2", "o3", D(5)))
    categories = table(spark, "product_sk string, product_id string", ("p1", "P1"), ("p1", "P1"), ("p1", "P1"), ("p2", "P2"))
    assert rows_of(A.recategorised_revenue_inflation(sales, categories)) == [("p1", "P1", 3, 2, D("10.00"), D("30.00"), D("20.00"))]


def test_cancelled_customer_orders(spark):
    end = dt.date(2024, 1, 31)
    sales = table(spark, "order_id string, order_sk string, customer_id string, order_date date, order_amount decimal(18,2)",
                  ("a", "a", "C1", end, D(1)), ("b", "b", "C1", dt.date(2024, 2, 1), D(2)), ("c", "c", "C1", None, D(3)),
                  ("d", "d", "C2", dt.date(2024, 2, 1), D(4)), ("e", "e", "C3", dt.date(2024, 2, 1), D(5)))
    customers = table(spark, "customer_id string, status string, valid_to date",
                      ("C1", "cancelled", end), ("C2", "active", end), ("C3", "cancelled", None))
    assert rows_of(A.cancelled_customer_orders(sales, customers)) == [("b", "b", "C1", dt.date(2024, 2, 1), end, D("2.00"))]


def test_late_rows_behind_watermark(spark):
    batch = table(spark, "order_id string, order_date string, order_amount string, created_at string",
                  ("a", "2024-01-05", "10.00", "2024-01-05 10:00:00"), (" a ", "2024-01-05", "1.00", "2024-01-04 00:00:00"),
                  ("b", "2024-01-06", "5.00", "2024-01-06 00:00:00"), ("c", "bad", "x", None))
    target = table(spark, "created_at string", ("2024-01-05 10:00:00",)).selectExpr("cast(created_at AS timestamp) AS created_at")
    assert rows_of(A.late_rows_behind_watermark(batch, target)) == [(None, 1, 1, D("0.00")), (JAN, 2, 1, D("11.00"))]


def test_customer_email_conflicts(spark):
    customers = table(spark, "customer_email string, customer_id string",
                      ("e1", "C2"), ("e1", "C1"), ("e1", "C1"), ("e2", "C3"), ("e2", "C3"), (None, "C4"), (None, "C5"))
    assert rows_of(A.customer_email_conflicts(customers)) == [("e1", 2, ["C1", "C2"])]


def test_discontinued_products_still_selling(spark):
    sales = table(spark, "product_sk string, order_sk string, order_date date, order_amount decimal(18,2)",
                  ("p1", "o1", dt.date(2024, 4, 1), D(10)), ("p1", "o2", dt.date(2024, 6, 30), D(5)),
                  ("p1", "o3", dt.date(2024, 3, 31), D(100)), ("p1", "o4", dt.date(2024, 7, 1), D(100)),
                  ("p2", "o5", dt.date(2024, 6, 1), D(7)))
    categories = table(spark, "product_sk string, product_id string, is_discontinued boolean",
                       ("p1", "P1", True), ("p1", "P1", True), ("p2", "P2", False))
    found = A.discontinued_products_still_selling(sales, categories, dt.date(2024, 6, 30))
    assert rows_of(found) == [("p1", "P1", 2, D("15.00"), dt.date(2024, 6, 30))]


def test_payment_method_mapping_audit(spark):
    sales = table(spark, "payment_method string", (" PayPal ",), (" PayPal ",), ("cheque",), (None,))
    assert rows_of(A.payment_method_mapping_audit(sales)) == [
        (" PayPal ", "paypal", True, 2), ("cheque", "cheque", False, 1), (None, None, False, 1)]


def test_duplicate_order_revenue(spark):
    sales = table(spark, "order_id string, order_amount decimal(18,2)",
                  ("a", D(10)), ("a", D(10)), ("a", D(5)), ("b", D(1)), ("c", None), ("c", None))
    assert rows_of(A.duplicate_order_revenue(sales)) == [("a", 3, 2, D("25.00"), D("10.00")), ("c", 2, 0, None, None)]


def test_top_products_keep_ties(spark):
    sales = table(spark, "category_name string, product_id string, order_sk string, order_amount decimal(18,2)",
                  ("Books", "P1", "o1", D(10)), ("Books", "P2", "o1", D(4)), ("Books", "P2", "o2", D(6)),
                  ("Books", "P3", "o3", D(5)), ("Books", None, "o4", D(100)))
    assert rows_of(A.top_products_by_revenue(sales, k=2)) == [("Books", "P1", D("10.00"), 1, 1), ("Books", "P2", D("10.00"), 2, 1)]


def test_distinct_customers_estimate_is_close(spark):
    sales = spark.range(20_000).selectExpr("DATE '2024-01-01' AS order_month", "concat(' C', id % 5000) AS customer_id")
    [(month, n, estimate)] = A.approx_distinct_customers_by_month(sales).collect()
    assert (month, n) == (JAN, 20_000) and abs(estimate - 5000) <= 4 * 0.01 * 5000


def test_amount_quantiles_keep_their_rank_error(spark):
    sales = spark.range(1, 10_001).selectExpr("'Books' AS category_name", "cast(id AS decimal(18,2)) AS order_amount")
    [(_, n, *found)] = A.approx_order_amount_quantiles(sales).collect()
    assert n == 10_000 and all(abs(x - y) <= 1 for x, y in zip(found, (5000, 9000, 9900)))
