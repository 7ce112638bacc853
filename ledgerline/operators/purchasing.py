"""Reports on what customers buy together and again, and on what to buy and from whom."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import pct, rounded_ratio, surrogate_key
from ledgerline.functions.arith import money
from ledgerline.sources.raw import ACCEPTED_CATEGORY_NAMES


def customer_lifetime_cohorts(enriched: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many come back, and their revenue, per later month.

    Sales are first summed per customer and month, so a customer with very many orders weighs no
    more than one with a single order a month.
    """
    months = (
        enriched.where("order_month IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("customer_id", "order_month")
        .agg(F.sum("order_amount").alias("revenue"))
    )
    cohorts = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    per_month = cohorts.groupBy("cohort_month", "order_month").agg(
        F.count("*").alias("active_customers"), money(F.sum("revenue")).alias("revenue")
    )
    # At most one row per pair of months.
    first = F.col("order_month") == F.col("cohort_month")
    cohort = Window.partitionBy("cohort_month")
    return per_month.select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
        F.max(F.when(first, F.col("active_customers"))).over(cohort).alias("cohort_customers"),
        "active_customers",
        "revenue",
        pct("revenue", F.max(F.when(first, F.col("revenue"))).over(cohort)).alias("revenue_retained_pct"),
    )


def subcategory_cross_sell(enriched: DataFrame) -> DataFrame:
    """Pairs of subcategories by how much more often than by chance the same customers buy both.

    Each customer is reduced to the set of subcategories bought, and equal sets are counted before
    any pair is formed. A set is at most as long as the catalogue's list of subcategories.
    """
    bought = enriched.where("customer_id IS NOT NULL AND subcategory != 'Unknown'").select("customer_id", "subcategory")
    sets = (
        bought.distinct()
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list("subcategory")).alias("bought"))
        .groupBy("bought")
        .agg(F.count("*").alias("customers"))
    )
    single = sets.select(F.explode("bought").alias("subcategory"), "customers").groupBy("subcategory").agg(
        F.sum("customers").alias("customers")
    )
    pairs = (
        sets.select("bought", "customers", F.posexplode("bought").alias("at", "subcategory_a"))
        .select("subcategory_a", F.explode(F.expr("slice(bought, at + 2, size(bought))")).alias("subcategory_b"), "customers")
        .groupBy("subcategory_a", "subcategory_b")
        .agg(F.sum("customers").alias("customers_both"))
    )
    everyone = sets.agg(F.sum("customers").alias("_n"))
    return (
        pairs.join(single.toDF("subcategory_a", "customers_a"), "subcategory_a")
        .join(single.toDF("subcategory_b", "customers_b"), "subcategory_b")
        .crossJoin(F.broadcast(everyone))
        .select(
            "subcategory_a",
            "subcategory_b",
            "customers_a",
            "customers_b",
            "customers_both",
            (F.col("customers_both") * F.col("_n").cast("double") / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift"),
        )
    )


def reorder_report(sales: DataFrame, categories: DataFrame, run_date: _dt.date, days: int = 90) -> DataFrame:
    """Products at or under their reorder point, with the units sold in the last ``days`` and how long the stock lasts."""
    recent = F.col("order_date").between(F.lit(run_date - _dt.timedelta(days=days - 1)), F.lit(run_date))
    sold = sales.where(recent).groupBy("product_sk").agg(F.sum("order_quantity").alias("units_sold"))
    due = categories.where("is_below_reorder_point AND NOT is_discontinued").join(sold, "product_sk", "left")
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    return due.select(
        "product_sk",
        "product_id",
        "category_name",
        "supplier_id",
        "stock_level",
        "reorder_point",
        units.alias("units_sold"),
        F.when(units > 0, rounded_ratio("stock_level", units, days, 1)).alias("days_of_stock"),
    )


def supplier_profit_report(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """What each supplier's products earn after discounts and purchase cost.

    A sale counts once per category row of its product, as in the enriched view.
    """
    sold = sales.select("order_sk", "product_sk", "net_order_amount", "order_quantity").dropna()
    costs = categories.where("cost_price IS NOT NULL").select("product_sk", "supplier_id", "cost_price")
    orders = (
        sold.join(costs, "product_sk")
        .groupBy("supplier_id", "order_sk")
        .agg(
            F.sum("order_quantity").alias("units"),
            F.sum("net_order_amount").alias("net"),
            F.sum(F.col("cost_price") * F.col("order_quantity")).alias("cost"),
        )
    )
    totals = orders.groupBy("supplier_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("units").cast("bigint").alias("units_sold"),
        money(F.sum("net")).alias("net_revenue"),
        money(F.sum("cost")).alias("purchase_cost"),
    )
    profit = money(F.col("net_revenue") - F.col("purchase_cost"))
    return totals.withColumn("gross_profit", profit).withColumn("profit_pct", pct("gross_profit", "net_revenue"))


def category_name_normalisation_audit(raw_categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Every raw spelling of a category name, its cleaned form, whether it is accepted, and its revenue.

    A sale counts once per raw row of its product, as in the enriched view.
    """
    revenue = sales.groupBy("product_sk").agg(F.sum("order_amount").alias("amount"))
    # Rows without a product id have no key and match no sale.
    key = F.when(F.col("product_id").isNotNull(), surrogate_key("product_id"))
    rows = raw_categories.select(F.col("category_name").alias("raw_value"), key.alias("product_sk"))
    return (
        rows.join(revenue, "product_sk", "left")
        .groupBy("raw_value")
        .agg(F.count("*").alias("n_rows"), money(F.coalesce(F.sum("amount"), F.lit(0))).alias("revenue"))
        .select(
            "raw_value",
            F.lower(F.trim("raw_value")).alias("cleaned_value"),
            F.coalesce(F.trim("raw_value").isin(*ACCEPTED_CATEGORY_NAMES), F.lit(False)).alias("is_accepted"),
            "n_rows",
            "revenue",
        )
    )


def product_demand_forecast(sales: DataFrame, months: list[_dt.date], run_date: _dt.date) -> DataFrame:
    """The units that each product should sell in the given months, with the actual ones where a month is over.

    A month's total is expected to differ from that of the month before as it did a year ago (not at
    all if that is unknown), and each product to keep its share of the last twelve months. Only earlier sales are
    used. Products without a sale before a month are not forecast for it.
    """
    sold = sales.where("product_id IS NOT NULL AND order_date IS NOT NULL").groupBy("product_id", "order_month").agg(
        F.coalesce(F.sum("order_quantity"), F.lit(0)).alias("units")
    )
    month = F.explode(F.array(*[F.lit(m) for m in months])).alias("forecast_month")
    sold = sold.select("*", month).where("order_month <= forecast_month")
    ago = F.months_between("forecast_month", "order_month").cast("int")

    def units(first: int, last: int):
        return F.coalesce(F.sum(F.when(ago.between(first, last), F.col("units"))), F.lit(0))

    # One row per forecast month.
    totals = sold.groupBy("forecast_month").agg(
        units(1, 12).alias("year"), units(1, 1).alias("latest"), units(12, 12).alias("same_then"), units(13, 13).alias("before_then")
    )
    season = F.when((F.col("same_then") > 0) & (F.col("before_then") > 0), F.col("same_then") / F.col("before_then")).otherwise(1.0)
    expected = F.when(F.col("year") > 0, F.greatest("latest", F.lit(0)) * season / F.col("year")).otherwise(0.0)
    products = sold.groupBy("product_id", "forecast_month").agg(
        F.max(ago).alias("first_sale"), F.greatest(units(1, 12), F.lit(0)).alias("share"), units(0, 0).cast("bigint").alias("actual")
    )
    over = F.last_day("forecast_month") < F.lit(run_date)
    return products.where("first_sale > 0").join(totals.select("forecast_month", expected.alias("expected")), "forecast_month").select(
        "product_id",
        "forecast_month",
        (F.col("share") * F.col("expected")).cast("double").alias("forecast_units"),
        F.when(over, F.col("actual")).alias("actual_units"),
    )
