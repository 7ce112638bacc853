"""The enriched view: every silver sale with its customer, product and category attributes.

The sales keep every row: they are joined by left outer equi-joins on surrogate keys.
No join is forced to broadcast: the product catalogue is small, but the customer
master grows with the business, so Spark chooses per join from the measured size
(``spark.sql.autoBroadcastJoinThreshold``) and falls back to a sort-merge join.
One counter-sales account places about a tenth of all orders and some products sell far more
than others, so the sales of one key are always dealt over several tasks. Adaptive execution
alone splits such a key only once its rows fill a few hundred MB in compressed form, which is
several GB in the memory of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import short_key
from ledgerline.operators.hot_keys import join_hot_key
from ledgerline.operators.silver import SILVER_SALES_COLUMNS, compact_sales, expand_sales

ENRICHED_EXTRA_COLUMNS = (
    "customer_name",
    "customer_email",
    "customer_status",
    "customer_is_active",
    "product_name",
    "category_id",
    "category_name",
    "subcategory",
    "brand",
    "cost_price",
    "retail_price",
    "gross_margin_amount",
    "margin_percent",
    "is_discontinued",
    "is_below_reorder_point",
    "is_flagged_for_review",
)


def sales_enriched(sales: DataFrame, products: DataFrame, categories: DataFrame, customers: DataFrame,
                   short_keys: bool = False) -> DataFrame:
    """Denormalise the star.

    A sale appears once per combination of matching dimension rows, so a product
    with two category rows doubles its sales; the checks report that fan-out.
    Unmatched products get ``Unknown Product`` / ``UNKNOWN`` / ``Unknown`` defaults;
    unmatched customers stay NULL. The sales travel through the joins in compact form. With
    ``short_keys`` their keys stay short, for reports that only count them.
    """
    product_key = short_key("product_sk", "product_id").alias("product_sk")
    p = products.select(product_key, "product_name")
    c = categories.select(
        product_key,
        "category_id",
        "category_name",
        "subcategory",
        "brand",
        "cost_price",
        "retail_price",
        "gross_margin_amount",
        "margin_percent",
        "is_discontinued",
        "is_below_reorder_point",
    )
    u = customers.select(
        short_key("customer_sk", "customer_id").alias("customer_sk"),
        "customer_name",
        "customer_email",
        F.col("status").alias("customer_status"),
        F.col("is_active").alias("customer_is_active"),
    )
    joined = join_hot_key(compact_sales(sales), p.join(c, "product_sk", "full"), "product_sk", "left", spread_by="order_sk", parts=8)
    joined = join_hot_key(joined, u, "customer_sk", "left", spread_by="order_sk", parts=8)
    return expand_sales(joined, short_keys).select(
        *SILVER_SALES_COLUMNS,
        "customer_name",
        "customer_email",
        "customer_status",
        "customer_is_active",
        F.coalesce("product_name", F.lit("Unknown Product")).alias("product_name"),
        F.coalesce("category_id", F.lit("UNKNOWN")).alias("category_id"),
        F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
        F.coalesce("subcategory", F.lit("Unknown")).alias("subcategory"),
        "brand",
        "cost_price",
        "retail_price",
        "gross_margin_amount",
        "margin_percent",
        "is_discontinued",
        "is_below_reorder_point",
        (F.col("is_high_discount") | F.col("is_high_shipping")).alias("is_flagged_for_review"),
    )
