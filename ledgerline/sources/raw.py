"""The four raw source tables: every column is text exactly as exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Column order of each raw export.
SALES_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "order_amount",
    "order_quantity",
    "payment_method",
    "discount_applied",
    "shipping_cost",
    "created_at",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_email", "start_date", "end_date", "status")
PRODUCT_COLUMNS = ("product_id", "product_name", "product_category_id")
PRODUCT_CATEGORY_COLUMNS = (
    "product_id",
    "category_id",
    "category_name",
    "subcategory",
    "brand",
    "supplier_id",
    "cost_price",
    "retail_price",
    "margin_percent",
    "stock_level",
    "reorder_point",
    "discontinued",
    "launch_date",
    "last_updated",
)

# Accepted payment methods after cleaning.
ACCEPTED_PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "bank_transfer")
# Accepted category names.
ACCEPTED_CATEGORY_NAMES = ("Electronics", "Clothing", "Home & Garden", "Sports", "Books")
# Accepted customer statuses after cleaning.
ACCEPTED_STATUSES = ("active", "cancelled")


def raw_schema(columns: tuple[str, ...]) -> StructType:
    """All-text schema for a raw export."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
