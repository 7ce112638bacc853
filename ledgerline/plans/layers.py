"""Wiring of the layers: raw tables → bronze → silver → enriched view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import bronze as B
from ledgerline.operators import enriched as E
from ledgerline.operators import silver as S
from ledgerline.params import RunParams
from ledgerline.sources.landing import read_csv_files, write_csv_files
from ledgerline.sources.raw import CUSTOMER_COLUMNS, PRODUCT_CATEGORY_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS, read_table

RAW_TABLE_NAMES = {
    "sales": "raw_sales_fact",
    "customers": "raw_customers",
    "products": "raw_products",
    "product_category": "raw_product_category",
}
RAW_COLUMNS = {
    "raw_sales_fact": SALES_COLUMNS,
    "raw_customers": CUSTOMER_COLUMNS,
    "raw_products": PRODUCT_COLUMNS,
    "raw_product_category": PRODUCT_CATEGORY_COLUMNS,
}
INCREMENT_TABLE_NAME = "raw_sales_increment"
LANDING_LINES_TABLE_NAME = "landing_lines"
CHANGE_LOG_TABLE_NAME = "sales_change_log"


@dataclass(frozen=True)
class Tables:
    """The four tables of one layer."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    product_category: DataFrame


def load_raw(spark: SparkSession, base_dir: str) -> Tables:
    """The four raw landing tables stored under ``base_dir``."""
    return Tables(**{k: read_table(spark, base_dir, v) for k, v in RAW_TABLE_NAMES.items()})


def write_raw_files(raw: Tables, folder: str) -> None:
    """Export the raw tables as CSV files, one folder each."""
    for attribute, name in RAW_TABLE_NAMES.items():
        write_csv_files(getattr(raw, attribute), f"{folder}/{name}")


def load_raw_files(spark: SparkSession, folder: str) -> Tables:
    """The four raw tables from CSV files, one folder each."""
    return Tables(**{k: read_csv_files(spark, f"{folder}/{name}", RAW_COLUMNS[name]) for k, name in RAW_TABLE_NAMES.items()})


def bronze_layer(raw: Tables, params: RunParams) -> Tables:
    return Tables(
        sales=B.bronze_sales_fact(raw.sales, params),
        customers=B.bronze_customers(raw.customers, params),
        products=B.bronze_products(raw.products, params),
        product_category=B.bronze_product_category(raw.product_category, params),
    )


def silver_layer(bronze: Tables, params: RunParams) -> Tables:
    return Tables(
        sales=S.silver_sales_fact(bronze.sales, params),
        customers=S.silver_customers(bronze.customers, params),
        products=S.silver_products(bronze.products, params),
        product_category=S.silver_product_category(bronze.product_category, params),
    )


def enriched_view(silver: Tables, short_keys: bool = False) -> DataFrame:
    return E.sales_enriched(silver.sales, silver.products, silver.product_category, silver.customers, short_keys)


def silver_from_raw(spark: SparkSession, base_dir: str, params: RunParams) -> Tables:
    return silver_layer(bronze_layer(load_raw(spark, base_dir), params), params)


def enriched_from_raw(spark: SparkSession, base_dir: str, params: RunParams, short_keys: bool = False) -> DataFrame:
    return enriched_view(silver_from_raw(spark, base_dir, params), short_keys)


def silver_increment(spark: SparkSession, base_dir: str, params: RunParams, keep_extra_columns: bool = True) -> DataFrame:
    """The later order batch typed like the silver sales table, extra columns kept by default."""
    raw = read_table(spark, base_dir, INCREMENT_TABLE_NAME)
    return S.silver_sales_fact(B.bronze(raw, params), params, keep_extra_columns=keep_extra_columns)
