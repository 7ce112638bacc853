"""Silver layer: typed, keyed and flagged versions of the raw tables.

Each function is one projection plus one filter over its bronze input, so Spark
runs it as a single narrow stage with no shuffle. Keys hash the untrimmed source
id; all other ids are trimmed. Duplicates are kept so the checks can see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    full_key,
    lenient_date,
    lenient_decimal,
    lenient_integer,
    lenient_timestamp,
    safe_divide,
    short_key,
    surrogate_key,
)
from ledgerline.params import RunParams
from ledgerline.sources.raw import SALES_COLUMNS

SILVER_SALES_COLUMNS = (
    "order_sk",
    "customer_sk",
    "product_sk",
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "order_month",
    "order_quarter",
    "order_year",
    "order_month_num",
    "order_quarter_num",
    "order_day_of_week",
    "order_day_of_year",
    "created_at",
    "order_amount",
    "order_quantity",
    "discount_applied",
    "shipping_cost",
    "discount_was_null",
    "shipping_was_null",
    "payment_method",
    "net_order_amount",
    "discount_amount",
    "unit_price",
    "is_zero_quantity",
    "is_high_discount",
    "is_high_shipping",
    "load_ts",
)


#: Keys of the sales table and the ids that they are made from.
_SALES_KEYS = {"order_sk": "order_id", "customer_sk": "customer_id", "product_sk": "product_id"}


def _derived(order_date: Column, amount: Column, quantity: Column, discount: Column) -> dict[str, Column]:
    """The sales columns that follow from the typed date, amount, quantity and discount."""
    return {
        "order_month": F.trunc(order_date, "month"),
        "order_quarter": F.trunc(order_date, "quarter"),
        "order_year": F.year(order_date),
        "order_month_num": F.month(order_date),
        "order_quarter_num": F.quarter(order_date),
        "order_day_of_week": F.dayofweek(order_date) - 1,
        "order_day_of_year": F.dayofyear(order_date),
        "net_order_amount": F.round(amount * (F.lit(1) - discount), 2).try_cast("decimal(18,2)"),
        "discount_amount": F.round(amount * discount, 2).try_cast("decimal(18,2)"),
        "unit_price": F.round(safe_divide(amount.cast("decimal(20,2)"), F.nullif(quantity, F.lit(0)).cast("decimal(20,0)")), 6).cast("decimal(38,6)"),
        "is_zero_quantity": F.coalesce(quantity, F.lit(0)) == 0,
    }


def compact_sales(sales: DataFrame) -> DataFrame:
    """Silver sales rows as they should travel through joins and sorts: short keys and no derived column.

    That is about a third of their size. ``expand_sales`` restores them.
    """
    dropped = _derived(*[F.lit(None)] * 4)
    return sales.select(*[short_key(c, _SALES_KEYS[c]).alias(c) if c in _SALES_KEYS else c for c in sales.columns if c not in dropped])


def expand_sales(compact: DataFrame, short_keys: bool = False) -> DataFrame:
    """The silver sales rows behind ``compact_sales``; further columns follow the standard ones.

    With ``short_keys`` the keys stay short, which is enough to compare and count them.
    """
    made = _derived(*map(F.col, ("order_date", "order_amount", "order_quantity", "discount_applied")))
    if not short_keys:
        made |= {key: full_key(key, source_id) for key, source_id in _SALES_KEYS.items()}
    extra = [c for c in compact.columns if c not in SILVER_SALES_COLUMNS]
    return compact.select(*[made[c].alias(c) if c in made else c for c in SILVER_SALES_COLUMNS], *extra)


def sales_columns(bronze: DataFrame, params: RunParams) -> list[Column]:
    """The 29 typed sales columns as expressions over a bronze (or raw) sales frame."""

    def key(c: str) -> Column:
        return surrogate_key(c, delimiter=params.sk_delimiter)

    order_date = lenient_date("order_date")
    amount = lenient_decimal("order_amount", 18, 2)
    quantity = lenient_integer("order_quantity")
    discount_read = lenient_decimal("discount_applied", 8, 4)
    shipping_read = lenient_decimal("shipping_cost", 18, 2)
    discount = F.coalesce(discount_read, F.lit(0)).cast("decimal(8,4)")
    shipping = F.coalesce(shipping_read, F.lit(0)).cast("decimal(18,2)")
    derived = {name: column.alias(name) for name, column in _derived(order_date, amount, quantity, discount).items()}
    return [
        key("order_id").alias("order_sk"),
        key("customer_id").alias("customer_sk"),
        key("product_id").alias("product_sk"),
        F.trim("order_id").alias("order_id"),
        F.trim("product_id").alias("product_id"),
        F.trim("customer_id").alias("customer_id"),
        order_date.alias("order_date"),
        derived["order_month"],
        derived["order_quarter"],
        derived["order_year"],
        derived["order_month_num"],
        derived["order_quarter_num"],
        derived["order_day_of_week"],
        derived["order_day_of_year"],
        lenient_timestamp("created_at").alias("created_at"),
        amount.alias("order_amount"),
        quantity.alias("order_quantity"),
        discount.alias("discount_applied"),
        shipping.alias("shipping_cost"),
        discount_read.isNull().alias("discount_was_null"),
        shipping_read.isNull().alias("shipping_was_null"),
        F.lower(F.trim("payment_method")).alias("payment_method"),
        derived["net_order_amount"],
        derived["discount_amount"],
        derived["unit_price"],
        derived["is_zero_quantity"],
        (discount > F.lit(params.flag_discount_threshold)).alias("is_high_discount"),
        (shipping > F.lit(params.flag_shipping_pct) * amount).alias("is_high_shipping"),
        params.load_ts().alias("load_ts"),
    ]


def silver_sales_fact(bronze: DataFrame, params: RunParams, keep_extra_columns: bool = False) -> DataFrame:
    """Type, key and flag every sales row with a non-NULL raw ``order_id``.

    With ``keep_extra_columns``, raw columns beyond the ten standard ones (such as a
    later batch's ``promo_code``) are appended after ``load_ts`` unchanged.
    """
    extra = [c for c in bronze.columns if c not in SALES_COLUMNS and c != "load_ts"] if keep_extra_columns else []
    return bronze.where(F.col("order_id").isNotNull()).select(*sales_columns(bronze, params), *extra)


def silver_customers(bronze: DataFrame, params: RunParams) -> DataFrame:
    """Normalise the customer master; ids sent twice stay twice."""
    status = F.lower(F.trim("status"))
    return bronze.where(F.col("customer_id").isNotNull()).select(
        surrogate_key("customer_id", delimiter=params.sk_delimiter).alias("customer_sk"),
        F.trim("customer_id").alias("customer_id"),
        F.trim("customer_name").alias("customer_name"),
        F.lower(F.trim("customer_email")).alias("customer_email"),
        status.alias("status"),
        F.when(status.isNotNull(), status == F.lit("active")).alias("is_active"),
        lenient_date("start_date").alias("valid_from"),
        lenient_date("end_date").alias("valid_to"),
        params.load_ts().alias("load_ts"),
    )


def silver_products(bronze: DataFrame, params: RunParams) -> DataFrame:
    """Trim and key the product master."""
    return bronze.where(F.col("product_id").isNotNull()).select(
        surrogate_key("product_id", delimiter=params.sk_delimiter).alias("product_sk"),
        F.trim("product_id").alias("product_id"),
        F.trim("product_category_id").alias("product_category_id"),
        F.trim("product_name").alias("product_name"),
        params.load_ts().alias("load_ts"),
    )


def silver_product_category(bronze: DataFrame, params: RunParams) -> DataFrame:
    """Type pricing and stock per product-category row and derive margin and reorder flags."""
    cost = lenient_decimal("cost_price", 18, 2)
    retail = lenient_decimal("retail_price", 18, 2)
    stock = lenient_integer("stock_level")
    reorder = lenient_integer("reorder_point")
    return bronze.where(F.col("product_id").isNotNull()).select(
        surrogate_key("product_id", "category_id", delimiter=params.sk_delimiter).alias("product_category_sk"),
        surrogate_key("product_id", delimiter=params.sk_delimiter).alias("product_sk"),
        F.trim("product_id").alias("product_id"),
        F.trim("category_id").alias("category_id"),
        F.trim("category_name").alias("category_name"),
        F.trim("subcategory").alias("subcategory"),
        F.trim("brand").alias("brand"),
        F.trim("supplier_id").alias("supplier_id"),
        cost.alias("cost_price"),
        retail.alias("retail_price"),
        lenient_decimal("margin_percent", 8, 2).alias("margin_percent"),
        (retail - cost).try_cast("decimal(18,2)").alias("gross_margin_amount"),
        stock.alias("stock_level"),
        reorder.alias("reorder_point"),
        (stock <= reorder).alias("is_below_reorder_point"),
        F.coalesce(F.lower(F.trim("discontinued")) == F.lit("true"), F.lit(False)).alias("is_discontinued"),
        lenient_date("launch_date").alias("launch_date"),
        lenient_date("last_updated").alias("last_updated"),
        params.load_ts().alias("load_ts"),
    )
