"""Gold reports over the enriched view.

Conventions shared by every report: revenue is the sum of gross ``order_amount``
over enriched rows (so join fan-out counts), an order count is the number of
distinct non-NULL ``order_sk``, and an average order value is the mean of the
non-NULL amounts. Money and percentages are rounded half away from zero to two
places from unrounded figures.

Most orders have one enriched row, which can be counted as it is; only orders with
several rows must be told apart. ``mark_repeated_orders`` finds these with one
shuffle on the order key, which spreads evenly even when one group (a hot customer
or a best-selling product) holds a large share of the rows. A report then adds up
single orders map-side and keeps one row per (group, order) for the others only, so
neither its shuffle nor a task's memory grows with the sales. Several reports of the
same rows can share the marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import date_range_filter, exact_ratio, pct, rounded_mean, validate_window
from ledgerline.functions.arith import money
from ledgerline.params import RunParams


#: Whether further rows may have the same ``order_sk``.
REPEATED = "order_is_repeated"


def _single() -> Column:
    return ~F.col(REPEATED) & F.col("order_sk").isNotNull()


def _repeated_order() -> Column:
    return F.when(F.col(REPEATED), F.col("order_sk"))


def mark_repeated_orders(enriched: DataFrame) -> DataFrame:
    """Add whether an order has several rows; rows that are marked already stay as they are."""
    if REPEATED in enriched.columns:
        return enriched
    return enriched.withColumn(REPEATED, F.count(F.lit(1)).over(Window.partitionBy("order_sk")) > 1)


def _per_order(df: DataFrame, keys: list[str], **aggs) -> DataFrame:
    """One row per group and repeated order, and one for all single orders of a group.

    The latter has a NULL ``order_sk`` and the number of its orders in ``single_orders``.
    """
    return mark_repeated_orders(df).groupBy(*keys, _repeated_order().alias("order_sk")).agg(
        F.count_if(_single()).alias("single_orders"), *[expr.alias(name) for name, expr in aggs.items()]
    )


def _order_count() -> Column:
    """The distinct orders of a group of ``_per_order`` rows."""
    return F.count("order_sk") + F.sum("single_orders")


def revenue_by_category_monthly(enriched: DataFrame, params: RunParams) -> DataFrame:
    """Revenue, distinct orders, units and average order value per (month, category).

    A NULL month is kept as its own group.
    """
    keys = ["order_month", "category_name"]
    per_order = _per_order(
        enriched,
        keys,
        rev=F.sum("order_amount"),
        n_amount=F.count("order_amount"),
        units=F.sum("order_quantity"),
    )
    g = per_order.groupBy(*keys).agg(
        F.sum("rev").alias("rev"),
        _order_count().alias("total_orders"),
        F.sum("units").alias("units"),
        F.sum("n_amount").alias("n_amount"),
    )
    return g.select(
        "order_month",
        "category_name",
        money("rev").alias("total_revenue"),
        F.col("total_orders").cast("bigint"),
        F.col("units").cast("bigint").alias("total_units_sold"),
        rounded_mean("rev", "n_amount").alias("avg_order_value"),
        params.load_ts().alias("load_ts"),
    )


def revenue_edge_cases(enriched: DataFrame, params: RunParams) -> DataFrame:
    """Per (month, category, payment method): orders, revenue, zero-quantity orders and shares.

    Shares divide by the sum over all methods of the same month and category. Rows
    with a NULL month are dropped; a NULL payment method is its own group.
    """
    keys = ["order_month", "category_name", "payment_method"]
    per_order = _per_order(
        enriched.where(F.col("order_month").isNotNull()),
        keys,
        rev=F.sum("order_amount"),
        zero=F.max(F.col("order_quantity") == 0),
        single_zero=F.count_if(_single() & (F.col("order_quantity") == 0)),
    )
    g = per_order.groupBy(*keys).agg(
        _order_count().alias("orders_by_method"),
        F.sum("rev").alias("rev"),
        (F.count_if(F.col("zero") & F.col("order_sk").isNotNull()) + F.sum("single_zero")).alias("zero_quantity_orders"),
    )
    cell = Window.partitionBy("order_month", "category_name")
    return g.select(
        "order_month",
        "category_name",
        "payment_method",
        F.col("orders_by_method").cast("bigint"),
        money("rev").alias("revenue_by_method"),
        F.col("zero_quantity_orders").cast("bigint"),
        pct("orders_by_method", F.sum("orders_by_method").over(cell)).alias("pct_orders_by_payment"),
        pct("rev", F.sum("rev").over(cell)).alias("pct_revenue_by_payment"),
        params.load_ts().alias("load_ts"),
    )


def customer_totals(enriched: DataFrame) -> DataFrame:
    """Lifetime revenue and distinct orders per trimmed ``customer_id`` of the enriched view."""
    per_order = _per_order(enriched, ["customer_id"], rev=F.sum("order_amount"))
    return per_order.groupBy("customer_id").agg(
        _order_count().alias("total_orders"),
        F.sum("rev").alias("total_purchase_amount"),
    )


def customer_tier(amount, params: RunParams):
    """``High Value`` / ``Medium Value`` / ``Low Value`` from lifetime spend."""
    return (
        F.when(amount >= F.lit(params.tier_high_value), F.lit("High Value"))
        .when(amount >= F.lit(params.tier_medium_value), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )


def customer_segments(enriched: DataFrame, customers: DataFrame, params: RunParams) -> DataFrame:
    """Every silver customer row with lifetime spend, distinct orders and a value tier.

    Customers without sales get 0 and 0 (``Low Value``); sales whose customer id
    matches no customer are absent; cancelled customers are included.
    """
    totals = customer_totals(enriched)
    joined = customers.select("customer_name", "customer_id").join(totals, "customer_id", "left")
    amount = F.coalesce(money("total_purchase_amount"), F.lit(0).cast("decimal(38,2)"))
    return joined.select(
        "customer_name",
        "customer_id",
        customer_tier(amount, params).alias("customer_tier"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        amount.alias("total_purchase_amount"),
        params.load_ts().alias("load_ts"),
    )


def payment_analysis(enriched: DataFrame, params: RunParams) -> DataFrame:
    """Revenue, average order value, distinct orders and shares of the total per payment method.

    The order share divides by the distinct order count over all rows, not by the
    sum of the per-method counts. A rollup gives both from one pass over the sales;
    the window that hands the total to each method sees one row per method.
    """
    g = mark_repeated_orders(enriched).rollup("payment_method").agg(
        F.grouping("payment_method").alias("is_total"),
        F.sum("order_amount").alias("rev"),
        F.count("order_amount").alias("n_amount"),
        (F.countDistinct(_repeated_order()) + F.count_if(_single())).alias("total_orders"),
    )
    total = lambda c: F.max(F.when(F.col("is_total") == 1, F.col(c))).over(Window.partitionBy())
    return (
        g.withColumns({"all_rev": total("rev"), "all_orders": total("total_orders")})
        .where("is_total = 0")
        .select(
            "payment_method",
            money("rev").alias("total_revenue"),
            rounded_mean("rev", "n_amount").alias("avg_order_value"),
            F.col("total_orders").cast("bigint"),
            pct("rev", "all_rev").alias("pct_of_total_revenue"),
            pct("total_orders", "all_orders").alias("pct_of_total_orders"),
            params.load_ts().alias("load_ts"),
        )
    )


def flagged_orders(enriched: DataFrame, params: RunParams) -> DataFrame:
    """Enriched rows with a discount above the limit or shipping above its share of the amount.

    Missing discount and shipping already read as 0; with a NULL amount only the
    discount can flag a row. Limits are strict. The output is as large as the
    flagged share of the input, so it is left unsorted.
    """
    discount = F.coalesce("discount_applied", F.lit(0))
    shipping = F.coalesce("shipping_cost", F.lit(0))
    flagged = (discount > F.lit(params.flag_discount_threshold)) | (
        shipping > F.lit(params.flag_shipping_pct) * F.col("order_amount")
    )
    return enriched.where(flagged).select(
        "order_id",
        "order_date",
        "order_amount",
        "order_quantity",
        "discount_applied",
        "shipping_cost",
        "payment_method",
        "customer_name",
        "product_name",
        "category_name",
        params.load_ts().alias("load_ts"),
    )


def seasonal_patterns(enriched: DataFrame, params: RunParams) -> DataFrame:
    """Monthly revenue per category with quarterly totals, growth, best/worst month and volatility.

    Category statistics (mean and coefficient of variation) include a NULL-month
    group; then NULL months are dropped before quarter growth and best/worst flags.
    Growth is carried by the first month of each quarter with data and compares the
    quarter with the previous quarter that has data; later months of a quarter get 0.
    All windows are partitioned by category over the small monthly table.
    """
    per_order = _per_order(enriched, ["category_name", "order_month"], rev=F.sum("order_amount"))
    monthly = per_order.groupBy("category_name", "order_month").agg(
        F.sum("rev").alias("monthly"),
        _order_count().alias("total_orders"),
    )
    category = Window.partitionBy("category_name")
    stats = monthly.select(
        "*",
        F.avg("monthly").over(category).alias("mean_exact"),
        F.sum("monthly").over(category).alias("sum_monthly"),
        F.count("monthly").over(category).alias("n_monthly"),
        F.stddev_samp(F.col("monthly").cast("double")).over(category).alias("sd"),
    ).where(F.col("order_month").isNotNull())

    quarter = F.trunc("order_month", "quarter")
    in_quarter = Window.partitionBy("category_name", quarter)
    by_month = Window.partitionBy("category_name").orderBy("order_month")
    with_q = stats.select(
        "*",
        quarter.alias("order_quarter"),
        F.sum("monthly").over(in_quarter).alias("quarterly"),
        F.max("monthly").over(category).alias("best"),
        F.min("monthly").over(category).alias("worst"),
    )
    prev = with_q.select(
        "*",
        F.lag("order_quarter").over(by_month).alias("prev_row_quarter"),
        F.lag("quarterly").over(by_month).alias("prev_quarterly"),
    )
    first_of_quarter = F.col("prev_row_quarter").isNull() | (F.col("prev_row_quarter") != F.col("order_quarter"))
    growth = F.when(first_of_quarter, F.round(pct_raw("quarterly", "prev_quarterly"), 2)).otherwise(F.lit(0))
    cv = F.round(F.lit(100.0) * F.col("sd") / F.col("mean_exact").cast("double"), 2)
    return prev.select(
        "category_name",
        "order_month",
        F.year("order_month").alias("order_year"),
        money("monthly").alias("monthly_revenue"),
        F.col("total_orders").cast("bigint"),
        money("quarterly").alias("quarterly_revenue"),
        growth.cast("decimal(38,2)").alias("qoq_growth_pct"),
        F.coalesce(F.col("monthly") == F.col("best"), F.lit(False)).alias("is_best_month"),
        F.coalesce(F.col("monthly") == F.col("worst"), F.lit(False)).alias("is_worst_month"),
        rounded_mean("sum_monthly", "n_monthly").alias("avg_monthly_revenue"),
        F.when(F.col("mean_exact") != 0, cv).cast("double").alias("coefficient_of_variation"),
        params.load_ts().alias("load_ts"),
    )


def pct_raw(current: str, previous: str):
    """Unrounded ``100 × (current − previous) ÷ previous``; NULL when previous is NULL or 0."""
    diff = F.col(current).cast("decimal(20,2)") - F.col(previous).cast("decimal(20,2)")
    return exact_ratio(diff, previous) * 100


def daily_revenue(enriched: DataFrame, params: RunParams) -> DataFrame:
    """Daily revenue, distinct orders and average order value inside the run's date window.

    The window is validated before any plan is built. Days without sales are absent.
    """
    validate_window(params.start_date, params.end_date)
    windowed = date_range_filter(enriched, "order_date", params.start_date, params.end_date)
    per_order = _per_order(windowed, ["order_date"], rev=F.sum("order_amount"), n_amount=F.count("order_amount"))
    g = per_order.groupBy("order_date").agg(
        F.sum("rev").alias("rev"),
        _order_count().alias("total_orders"),
        F.sum("n_amount").alias("n_amount"),
    )
    return g.select(
        "order_date",
        money("rev").alias("total_revenue"),
        F.col("total_orders").cast("bigint"),
        rounded_mean("rev", "n_amount").alias("avg_order_value"),
        params.load_ts().alias("load_ts"),
    )
