"""Further reports over the warehouse: tiers by category, review shares, join losses,
recategorisation over-counts, account and watermark audits, top products and
approximate statistics.

They follow the gold conventions: revenue is the sum of ``order_amount``, an order
count is the distinct ``order_sk`` count, money is rounded to cents, and distinct
counts are taken in two steps so hot groups combine map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import full_key, lenient_date, lenient_decimal, lenient_timestamp, pct, short_key
from ledgerline.functions.arith import money
from ledgerline.operators.hot_keys import join_hot_key
from ledgerline.operators.incremental import high_water_mark
from ledgerline.sources.raw import ACCEPTED_PAYMENT_METHODS

TIER_ORDER = ("Low Value", "Medium Value", "High Value")


def _tier_rank(c: Column) -> Column:
    return F.when(c == TIER_ORDER[2], 3).when(c == TIER_ORDER[1], 2).when(c == TIER_ORDER[0], 1)


def revenue_by_tier_and_category(enriched: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per (customer tier, category).

    A customer id with several segment rows takes its highest tier. Sales whose
    customer has no tier are dropped.
    """
    tiers = segments.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(_tier_rank(F.col("customer_tier"))).alias("tier_rank")
    )
    tiers = tiers.select(
        "customer_id",
        F.when(F.col("tier_rank") == 3, TIER_ORDER[2])
        .when(F.col("tier_rank") == 2, TIER_ORDER[1])
        .otherwise(TIER_ORDER[0])
        .alias("customer_tier"),
    )
    sales = join_hot_key(enriched, tiers, "customer_id", "inner", spread_by="order_sk")
    keys = ["customer_tier", "category_name"]
    return sales.groupBy(*keys).agg(
        money(F.sum("order_amount")).alias("total_revenue"),
        F.countDistinct("order_sk").alias("total_orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def flagged_share_by_category_month(enriched: DataFrame) -> DataFrame:
    """Share of distinct orders flagged for review per (month, category), with flagged revenue."""
    keys = ["order_month", "category_name"]
    flagged = F.col("is_flagged_for_review") == F.lit(True)
    per_order = (
        enriched.where(F.col("order_month").isNotNull())
        .groupBy(*keys, "order_sk")
        .agg(
            F.max(F.coalesce(flagged, F.lit(False))).alias("any_flagged"),
            F.sum(F.when(flagged, F.col("order_amount"))).alias("flagged_rev"),
        )
    )
    g = per_order.groupBy(*keys).agg(
        F.count("order_sk").alias("total_orders"),
        F.count(F.when(F.col("any_flagged") & F.col("order_sk").isNotNull(), 1)).alias("flagged_orders"),
        F.sum("flagged_rev").alias("flagged_rev"),
    )
    return g.select(
        *keys,
        F.col("total_orders").cast("bigint"),
        F.col("flagged_orders").cast("bigint"),
        pct("flagged_orders", "total_orders").alias("flagged_pct"),
        F.coalesce(money("flagged_rev"), F.lit(0).cast("decimal(38,2)")).alias("flagged_revenue"),
    )


def unmatched_sales_impact(sales: DataFrame, products: DataFrame, categories: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order month: orders losing their product, category or customer, and the revenue involved.

    Each dimension is reduced to its distinct keys before the lookup, so a sale is
    counted once however many dimension rows match it.
    """

    def keys_of(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    s = join_hot_key(
        sales.select("order_month", "order_sk", "product_sk", "customer_sk", "order_amount")
        .join(keys_of(products, "product_sk", "has_product"), "product_sk", "left")
        .join(keys_of(categories, "product_sk", "has_category"), "product_sk", "left"),
        keys_of(customers, "customer_sk", "has_customer"), "customer_sk", "left", spread_by="order_sk",
    )
    no_p = F.col("has_product").isNull()
    no_c = F.col("has_category").isNull()
    no_u = F.col("has_customer").isNull()
    per_order = s.groupBy("order_month", "order_sk").agg(
        F.max(no_p).alias("no_p"),
        F.max(no_c).alias("no_c"),
        F.max(no_u).alias("no_u"),
        F.sum(F.when(no_p | no_c | no_u, F.col("order_amount"))).alias("lost_rev"),
    )
    real = F.col("order_sk").isNotNull()
    g = per_order.groupBy("order_month").agg(
        F.count("order_sk").alias("total_orders"),
        F.count(F.when(real & F.col("no_p"), 1)).alias("no_product_orders"),
        F.count(F.when(real & F.col("no_c"), 1)).alias("no_category_orders"),
        F.count(F.when(real & F.col("no_u"), 1)).alias("no_customer_orders"),
        F.sum("lost_rev").alias("lost_rev"),
    )
    return g.select(
        "order_month",
        *[F.col(c).cast("bigint") for c in ("total_orders", "no_product_orders", "no_category_orders", "no_customer_orders")],
        F.coalesce(money("lost_rev"), F.lit(0).cast("decimal(38,2)")).alias("unmatched_revenue"),
    )


def recategorised_revenue_inflation(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with several category rows and the revenue the enriched view over-counts for them."""
    multi = (
        categories.groupBy("product_sk")
        .agg(F.count(F.lit(1)).alias("category_rows"), F.min("product_id").alias("product_id"))
        .where(F.col("category_rows") > 1)
    )
    per_order = (
        sales.join(multi.select("product_sk"), "product_sk", "left_semi")
        .groupBy("product_sk", "order_sk")
        .agg(F.sum("order_amount").alias("rev"))
    )
    g = per_order.groupBy("product_sk").agg(F.count("order_sk").alias("orders"), F.sum("rev").alias("base"))
    out = g.join(multi, "product_sk", "inner")
    enriched_rev = F.col("base") * F.col("category_rows")
    return out.select(
        "product_sk",
        "product_id",
        F.col("category_rows").cast("bigint"),
        F.col("orders").cast("bigint"),
        money("base").alias("base_revenue"),
        money(enriched_rev).alias("enriched_revenue"),
        money(enriched_rev - F.col("base")).alias("over_count"),
    )


def cancelled_customer_orders(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales dated after the validity end of a cancelled customer account, one row per (sale, account row)."""
    cancelled = customers.where((F.col("status") == "cancelled") & F.col("valid_to").isNotNull()).select(
        "customer_id", "valid_to"
    )
    order_key = short_key("order_sk", "order_id").alias("order_sk")
    s = sales.where(F.col("order_date").isNotNull()).select("order_id", order_key, "customer_id", "order_date", "order_amount")
    late = join_hot_key(s, cancelled, "customer_id", "inner", spread_by="order_sk").where(F.col("order_date") > F.col("valid_to"))
    return late.select("order_id", full_key("order_sk", "order_id").alias("order_sk"), "customer_id", "order_date", "valid_to", "order_amount")


def late_rows_behind_watermark(batch_raw: DataFrame, target: DataFrame, watermark_col: str = "created_at") -> DataFrame:
    """Per order month, the raw batch rows a strict high-water-mark filter on ``watermark_col`` would drop.

    Dropped rows are those whose timestamp is missing, unreadable, or at or before
    the target's mark: the complement of ``incremental_filter``.
    """
    mark = target.agg(high_water_mark(target, watermark_col).alias("_mark"))
    ts = lenient_timestamp(watermark_col)
    dropped = batch_raw.crossJoin(F.broadcast(mark)).where(ts.isNull() | (ts <= F.col("_mark")))
    rows = dropped.select(
        F.trunc(lenient_date("order_date"), "month").alias("order_month"),
        F.trim("order_id").alias("oid"),
        lenient_decimal("order_amount", 18, 2).alias("amount"),
    )
    per_order = rows.groupBy("order_month", "oid").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    g = per_order.groupBy("order_month").agg(
        F.sum("n").alias("dropped_rows"),
        F.count("oid").alias("dropped_orders"),
        F.sum("amount").alias("amount"),
    )
    return g.select(
        "order_month",
        F.col("dropped_rows").cast("bigint"),
        F.col("dropped_orders").cast("bigint"),
        F.coalesce(money("amount"), F.lit(0).cast("decimal(38,2)")).alias("dropped_amount"),
    )


def customer_email_conflicts(customers: DataFrame) -> DataFrame:
    """Emails held by two or more distinct customer ids, with the ids in ascending order.

    Pairs are made distinct first (a shuffle on email and id), so only one entry per
    id reaches the per-email list.
    """
    pairs = customers.where(F.col("customer_email").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_email", "customer_id"
    ).distinct()
    g = pairs.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids")
    )
    return g.where(F.col("customers") >= 2).select("customer_email", F.col("customers").cast("bigint"), "customer_ids")


def discontinued_products_still_selling(
    sales: DataFrame, categories: DataFrame, run_date: _dt.date, days: int = 90
) -> DataFrame:
    """Products marked discontinued with sales in the ``days`` days up to the run date (inclusive)."""
    start = run_date - _dt.timedelta(days=days)
    discontinued = (
        categories.where(F.col("is_discontinued"))
        .groupBy("product_sk")
        .agg(F.min("product_id").alias("product_id"))
    )
    recent = sales.where(F.col("order_date").between(F.lit(start), F.lit(run_date))).join(
        discontinued.select("product_sk"), "product_sk", "left_semi"
    )
    per_order = recent.groupBy("product_sk", "order_sk").agg(
        F.sum("order_amount").alias("rev"), F.max("order_date").alias("last")
    )
    g = per_order.groupBy("product_sk").agg(
        F.count("order_sk").alias("orders"), F.sum("rev").alias("rev"), F.max("last").alias("last_order_date")
    )
    return g.join(discontinued, "product_sk", "inner").select(
        "product_sk", "product_id", F.col("orders").cast("bigint"), money("rev").alias("revenue"), "last_order_date"
    )


def payment_method_mapping_audit(raw_sales: DataFrame) -> DataFrame:
    """Each raw payment-method spelling, its cleaned value, whether that is accepted, and its row count."""
    g = raw_sales.groupBy(F.col("payment_method").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    cleaned = F.lower(F.trim("raw_value"))
    return g.select(
        "raw_value",
        cleaned.alias("cleaned_value"),
        F.coalesce(cleaned.isin(list(ACCEPTED_PAYMENT_METHODS)), F.lit(False)).alias("is_accepted"),
        F.col("n_rows").cast("bigint"),
    )


def duplicate_order_revenue(sales: DataFrame) -> DataFrame:
    """Trimmed order ids held by several silver rows, with their distinct, summed and largest amounts.

    Nearly all ids have one row. These are dropped after one sort by id, which can spill, so that
    only the others take room in the hash tables of the sums.
    """
    n_rows = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    repeated = sales.select("order_id", "order_amount", n_rows.alias("n_rows")).where("n_rows >= 2")
    per_amount = repeated.groupBy("order_id", "order_amount").agg(F.count(F.lit(1)).alias("n"))
    g = per_amount.groupBy("order_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("order_amount").alias("distinct_amounts"),
        F.sum(F.col("order_amount") * F.col("n")).alias("summed"),
        F.max("order_amount").alias("max_amount"),
    )
    return g.select(
        "order_id",
        F.col("n_rows").cast("bigint"),
        F.col("distinct_amounts").cast("bigint"),
        money("summed").alias("summed_amount"),
        F.col("max_amount").cast("decimal(18,2)"),
    )


def top_products_by_revenue(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each category, ties sharing a rank (so possibly more rows).

    Ranking runs over one row per (category, product), and Spark limits each
    category's window to the top ranks before sorting the rest.
    """
    per_order = (
        enriched.where(F.col("product_id").isNotNull())
        .groupBy("category_name", "product_id", "order_sk")
        .agg(F.sum("order_amount").alias("rev"))
    )
    g = per_order.groupBy("category_name", "product_id").agg(
        F.sum("rev").alias("rev"), F.count("order_sk").alias("orders")
    )
    ranked = g.select(
        "*", F.rank().over(Window.partitionBy("category_name").orderBy(F.col("rev").desc_nulls_last())).alias("revenue_rank")
    ).where(F.col("revenue_rank") <= k)
    return ranked.select(
        "category_name",
        "product_id",
        money("rev").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("revenue_rank").cast("int"),
    )


def approx_distinct_customers_by_month(sales: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct customers per order month, from mergeable HyperLogLog++ sketches.

    Each task sketches its rows and only the sketches are shuffled, so a hot
    customer or a huge month costs no more than any other.
    """
    return (
        sales.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.approx_count_distinct(F.trim("customer_id"), rsd=relative_sd).cast("double").alias("customers_estimate"),
        )
        .select("order_month", F.col("order_rows").cast("bigint"), "customers_estimate")
    )


def approx_order_amount_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order amount per category from mergeable quantile sketches.

    The rank error is at most ``1 / accuracy`` of the category's row count.
    """
    q = F.percentile_approx("order_amount", [0.5, 0.9, 0.99], accuracy)
    g = (
        enriched.where(F.col("order_amount").isNotNull())
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("q"))
    )
    return g.select(
        "category_name",
        F.col("n_amounts").cast("bigint"),
        *[F.col("q").getItem(i).cast("decimal(18,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )
