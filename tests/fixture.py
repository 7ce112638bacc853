"""A small hand-worked warehouse: three customers, one product, five orders and a dropped row.

Names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.layers import Tables
from ledgerline.sources.raw import CUSTOMER_COLUMNS, PRODUCT_CATEGORY_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS, raw_schema

SALES_ROWS = [
    ("O1", "P1", "C1", "2024-01-07", "100.00", "2", "credit_card", "0.30", "10.00", "2024-01-07 10:00:00"),
    ("O2", "P1", "C2", "2024-02-10", "200.00", "0", " PayPal ", "0.31", None, "2024-02-10 10:00:00"),
    ("O3", "P1", "C2", "2024-03-15", "300.00", None, "paypal", None, "30.01", "2024-03-15 10:00:00"),
    ("O4", "P1", "C1", "2024-04-01", "900.00", "3", "debit_card", "0.10", "5.00", "2024-04-01 10:00:00"),
    ("O5", "P9", "C9", "2024-04-01", "50.00", "1", "bank_transfer", "abc", "0", "2024-04-01T11:00:00"),
    (None, "P1", "C1", "2024-01-07", "999.00", "1", "paypal", "0", "0", "2024-01-07 12:00:00"),
]
CUSTOMER_ROWS = [
    ("C1", "Ada Example", "ada@example.test", "2020-01-01", None, "active"),
    ("C2", "Bo Example", "bo@example.test", "2020-01-01", None, "active"),
    ("C3", "Cy Example", "cy@example.test", "2020-01-01", "2023-12-31", "cancelled"),
]
PRODUCT_ROWS = [("P1", "Example Book 1", "CAT1")]
CATEGORY_ROWS = [
    ("P1", "CAT1", "Books", "Fiction", "ExampleBrand", "S0001", "8.00", "12.00", "33", "5", "10", "false",
     "2020-01-01", "2024-01-01"),
]


def frame(spark: SparkSession, rows, columns) -> DataFrame:
    return spark.createDataFrame(rows, raw_schema(tuple(columns)))


def raw_tables(spark: SparkSession, sales=None, customers=None, products=None, categories=None) -> Tables:
    return Tables(
        sales=frame(spark, sales if sales is not None else SALES_ROWS, SALES_COLUMNS),
        customers=frame(spark, customers if customers is not None else CUSTOMER_ROWS, CUSTOMER_COLUMNS),
        products=frame(spark, products if products is not None else PRODUCT_ROWS, PRODUCT_COLUMNS),
        product_category=frame(spark, categories if categories is not None else CATEGORY_ROWS,
                               PRODUCT_CATEGORY_COLUMNS),
    )
