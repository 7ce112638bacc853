"""One customer or product with very many orders does not fill one task."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import analytics as A
from ledgerline.operators import bronze as B
from ledgerline.operators import linking
from ledgerline.operators import silver as S
from ledgerline.params import RunParams
from ledgerline.plans import layers as L
from ledgerline.sources.raw import SALES_COLUMNS
from tests.fixture import SALES_ROWS, frame, raw_tables


def test_late_orders_of_one_customer_are_spread(spark):
    # Ids and dates are made up for the test.
    sales = spark.range(400).select(
        F.concat(F.lit("O"), "id").alias("order_id"), F.md5(F.concat(F.lit("O"), "id")).alias("order_sk"), F.when(F.col("id") >= 0, "C1").alias("customer_id"),
        F.lit(dt.date(2024, 5, 1)).alias("order_date"), F.lit(1).cast("decimal(18,2)").alias("order_amount"),
    )
    customers = spark.createDataFrame([("C1", "cancelled", dt.date(2024, 1, 1))], "customer_id string, status string, valid_to date")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        late = A.cancelled_customer_orders(sales, customers)
        rows = late.select("order_sk", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.order_sk for r in rows} == {r.order_sk for r in sales.collect()} and len(rows) == 400
    assert len({r.task for r in rows}) > 1


def _without_help(spark, job):
    """What ``job`` returns when Spark neither broadcasts a side of a join nor splits large partitions."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return job()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_sales_of_one_customer_and_product_are_spread(spark):
    # Made up for the test: 200 orders of one product by one customer.
    params = RunParams(run_ts="2025-01-06 06:00:00")
    sales = frame(spark, [(f"O{i}",) + SALES_ROWS[0][1:] for i in range(200)], SALES_COLUMNS)
    silver = L.silver_layer(L.bronze_layer(raw_tables(spark), params), params)
    tables = L.Tables(S.silver_sales_fact(B.bronze(sales, params), params), silver.customers, silver.products, silver.product_category)
    rows = _without_help(spark, lambda: L.enriched_view(tables).select("order_id", "customer_name", "product_name", "category_name", F.spark_partition_id().alias("task")).collect())
    assert {r.order_id for r in rows} == {f"O{i}" for i in range(200)} and len(rows) == 200
    assert {(r.customer_name, r.product_name, r.category_name) for r in rows} == {("Ada Example", "Example Book 1", "Books")}
    assert len({r.task for r in rows}) > 1


def test_products_known_to_one_table_keep_their_values(spark):
    # Made up for the test: P2 has only a name, P3 only a category, and P1 two categories.
    params = RunParams(run_ts="2025-01-06 06:00:00")
    category = raw_tables(spark).product_category.first()
    raw = raw_tables(
        spark, sales=[(f"O{i}", f"P{i}") + SALES_ROWS[0][2:] for i in (1, 2, 3, 4)],
        products=[("P1", "One", "CAT1"), ("P2", "Two", "CAT1")],
        categories=[tuple(category), ("P1", "CAT2", "Sports") + tuple(category)[3:], ("P3",) + tuple(category)[1:]],
    )
    enriched = L.enriched_view(L.silver_layer(L.bronze_layer(raw, params), params))
    assert sorted(map(tuple, enriched.select("order_id", "product_name", "category_name").collect())) == [
        ("O1", "One", "Books"), ("O1", "One", "Sports"), ("O2", "Two", "Unknown"), ("O3", "Unknown Product", "Books"), ("O4", "Unknown Product", "Unknown"),
    ]


def test_linked_accounts_spread_a_frequent_customer(spark):
    # Ids, addresses and amounts are made up for the test.
    customers = spark.createDataFrame([("C1", "a@example.test"), ("C2", "a@example.test")], "customer_id string, customer_email string")
    sales = spark.range(50).select(F.lit("C1").alias("customer_id"), F.concat(F.lit("O"), F.col("id") % 40).alias("order_sk"), F.lit(2).cast("decimal(18,2)").alias("order_amount"))
    linked = linking.linked_customer_accounts(customers, sales, RunParams(run_ts="2025-01-06 06:00:00"), lambda df: df.localCheckpoint())
    assert sorted((r.customer_id, r.group_id, r.total_orders, int(r.total_purchase_amount)) for r in linked.collect()) == [("C1", "C1", 40, 100), ("C2", "C1", 40, 100)]
    assert "_part" in linked._jdf.queryExecution().toString()


def test_repeated_orders_are_found_with_one_shuffle(spark):
    # Ids and amounts are made up for the test.
    rows = [("O1", 1), ("O1", 1), ("O1", None), ("O2", 5), (None, 3), (None, 4)]
    sales = spark.createDataFrame(rows, "order_id string, order_amount int").withColumn("order_amount", F.col("order_amount").cast("decimal(18,2)"))
    repeated = A.duplicate_order_revenue(sales)
    assert {(r.order_id, r.n_rows, r.distinct_amounts, int(r.summed_amount), int(r.max_amount)) for r in repeated.collect()} == {("O1", 3, 1, 2, 1), (None, 2, 2, 7, 4)}
    assert _without_help(spark, lambda: A.duplicate_order_revenue(sales)._jdf.queryExecution().executedPlan().toString()).count("Exchange hashpartitioning") == 1
