"""The declared data-quality suite: every check instance bound to the warehouse tables.

``DECLARED_CHECKS`` lists each instance as (table, column, check, arguments).
Table names: ``raw_*`` are the landing tables as loaded, ``bronze_*`` the bronze
views, ``sales_fact`` / ``customers`` / ``products`` / ``product_category`` the
silver tables, then ``sales_enriched`` and the gold reports.

Row-level checks (not-null, range, fraction and future-date tests) of one table
are fused into a single aggregate with one conditional count per instance, so
each table is scanned once for all of them. Grouped checks run as their own
aggregates. Instances run as concurrent jobs and the report holds one count each.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import checks as C
from ledgerline.params import RunParams

# Every declared check instance: (table, column, check, arguments).
DECLARED_CHECKS = (
    ('raw_sales_fact', 'order_id', 'unique', {}),
    ('raw_sales_fact', 'order_id', 'not_null', {}),
    ('raw_sales_fact', 'product_id', 'not_null', {}),
    ('raw_sales_fact', 'customer_id', 'not_null', {}),
    ('raw_sales_fact', 'order_date', 'not_null', {}),
    ('raw_sales_fact', 'order_amount', 'not_null', {}),
    ('raw_sales_fact', 'payment_method', 'not_null', {}),
    ('raw_sales_fact', 'payment_method', 'accepted_values', {'values': ['credit_card', 'debit_card', 'paypal', 'bank_transfer']}),
    ('raw_customers', 'customer_id', 'unique', {}),
    ('raw_customers', 'customer_id', 'not_null', {}),
    ('raw_customers', 'customer_email', 'not_null', {}),
    ('raw_customers', 'customer_email', 'unique', {}),
    ('raw_customers', 'status', 'accepted_values', {'values': ['active', 'cancelled']}),
    ('raw_products', 'product_id', 'unique', {}),
    ('raw_products', 'product_id', 'not_null', {}),
    ('raw_product_category', 'product_id', 'unique', {}),
    ('raw_product_category', 'product_id', 'not_null', {}),
    ('raw_product_category', 'category_name', 'accepted_values', {'values': ['Electronics', 'Clothing', 'Home & Garden', 'Sports', 'Books']}),
    ('bronze_sales_fact', 'order_id', 'not_null', {}),
    ('bronze_sales_fact', 'order_amount', 'not_null', {}),
    ('bronze_sales_fact', 'payment_method', 'not_null', {}),
    ('bronze_sales_fact', 'load_ts', 'not_null', {}),
    ('bronze_customers', 'customer_id', 'not_null', {}),
    ('bronze_customers', 'load_ts', 'not_null', {}),
    ('bronze_products', 'product_id', 'not_null', {}),
    ('bronze_products', 'load_ts', 'not_null', {}),
    ('bronze_product_category', 'product_id', 'not_null', {}),
    ('bronze_product_category', 'load_ts', 'not_null', {}),
    ('sales_fact', 'load_ts', 'freshness', {'warn_after_hours': 24, 'error_after_hours': 48}),
    ('sales_fact', 'order_date', 'row_count_match_by_date', {'compare_col': 'order_date', 'date_part': 'day', 'threshold_pct': 0}),
    ('sales_fact', 'order_amount', 'sum_threshold', {'group_col': 'product_id', 'min_value': 0, 'allow_zero': False}),
    ('sales_fact', 'order_date', 'no_data_loss', {'source_col': 'order_date', 'date_part': 'day', 'tolerance_pct': 0}),
    ('sales_fact', 'order_sk', 'unique', {}),
    ('sales_fact', 'order_sk', 'not_null', {}),
    ('sales_fact', 'order_sk', 'no_null_surrogate_keys', {}),
    ('sales_fact', 'order_sk', 'no_duplicate_surrogate_keys', {'natural_key': 'order_id'}),
    ('sales_fact', 'customer_sk', 'not_null', {}),
    ('sales_fact', 'product_sk', 'not_null', {}),
    ('sales_fact', 'order_id', 'unique', {}),
    ('sales_fact', 'order_id', 'not_null', {}),
    ('sales_fact', 'order_date', 'not_null', {}),
    ('sales_fact', 'order_date', 'no_future_dates', {}),
    ('sales_fact', 'order_amount', 'not_null', {}),
    ('sales_fact', 'order_amount', 'positive_amount', {}),
    ('sales_fact', 'order_quantity', 'not_null', {}),
    ('sales_fact', 'discount_applied', 'not_null', {}),
    ('sales_fact', 'discount_applied', 'valid_fraction', {}),
    ('sales_fact', 'shipping_cost', 'not_null', {}),
    ('sales_fact', 'shipping_cost', 'accepted_range', {'min_value': 0}),
    ('sales_fact', 'payment_method', 'not_null', {}),
    ('sales_fact', 'payment_method', 'accepted_values', {'values': ['credit_card', 'debit_card', 'paypal', 'bank_transfer']}),
    ('sales_fact', 'payment_method', 'values_not_blank', {}),
    ('sales_fact', 'net_order_amount', 'not_null', {}),
    ('sales_fact', 'net_order_amount', 'metric_consistency', {'expression': 'order_amount * (1 - discount_applied)', 'tolerance': 0.01}),
    ('sales_fact', 'is_zero_quantity', 'not_null', {}),
    ('sales_fact', 'is_high_discount', 'not_null', {}),
    ('sales_fact', 'is_high_shipping', 'not_null', {}),
    ('sales_fact', 'load_ts', 'not_null', {}),
    ('customers', 'customer_sk', 'unique', {}),
    ('customers', 'customer_sk', 'not_null', {}),
    ('customers', 'customer_id', 'unique', {}),
    ('customers', 'customer_id', 'not_null', {}),
    ('customers', 'customer_email', 'not_null', {}),
    ('customers', 'customer_email', 'unique', {}),
    ('customers', 'status', 'not_null', {}),
    ('customers', 'status', 'accepted_values', {'values': ['active', 'cancelled']}),
    ('customers', 'is_active', 'not_null', {}),
    ('customers', 'valid_from', 'not_null', {}),
    ('customers', 'load_ts', 'not_null', {}),
    ('products', 'product_sk', 'unique', {}),
    ('products', 'product_sk', 'not_null', {}),
    ('products', 'product_id', 'unique', {}),
    ('products', 'product_id', 'not_null', {}),
    ('products', 'product_name', 'not_null', {}),
    ('products', 'load_ts', 'not_null', {}),
    ('product_category', 'product_category_sk', 'unique', {}),
    ('product_category', 'product_category_sk', 'not_null', {}),
    ('product_category', 'product_sk', 'not_null', {}),
    ('product_category', 'product_id', 'unique', {}),
    ('product_category', 'product_id', 'not_null', {}),
    ('product_category', 'category_name', 'not_null', {}),
    ('product_category', 'category_name', 'accepted_values', {'values': ['Electronics', 'Clothing', 'Home & Garden', 'Sports', 'Books']}),
    ('product_category', 'cost_price', 'not_null', {}),
    ('product_category', 'cost_price', 'positive_amount', {}),
    ('product_category', 'retail_price', 'not_null', {}),
    ('product_category', 'retail_price', 'positive_amount', {}),
    ('product_category', 'margin_percent', 'not_null', {}),
    ('product_category', 'margin_percent', 'accepted_range', {'min_value': 0, 'max_value': 100}),
    ('product_category', 'is_discontinued', 'not_null', {}),
    ('product_category', 'load_ts', 'not_null', {}),
    ('sales_enriched', 'order_sk', 'unique', {}),
    ('sales_enriched', 'order_sk', 'not_null', {}),
    ('sales_enriched', 'order_id', 'unique', {}),
    ('sales_enriched', 'order_id', 'not_null', {}),
    ('sales_enriched', 'order_date', 'not_null', {}),
    ('sales_enriched', 'category_name', 'not_null', {}),
    ('sales_enriched', 'category_name', 'values_not_blank', {}),
    ('sales_enriched', 'category_name', 'null_rate', {'max_null_pct': 0}),
    ('sales_enriched', 'payment_method', 'not_null', {}),
    ('sales_enriched', 'order_amount', 'not_null', {}),
    ('sales_enriched', 'order_amount', 'positive_amount', {}),
    ('sales_enriched', 'discount_applied', 'not_null', {}),
    ('sales_enriched', 'discount_applied', 'valid_fraction', {}),
    ('revenue_by_category_monthly', 'load_ts', 'freshness', {'warn_after_hours': 24, 'error_after_hours': 48}),
    ('revenue_by_category_monthly', 'order_month', 'not_null', {}),
    ('revenue_by_category_monthly', 'category_name', 'not_null', {}),
    ('revenue_by_category_monthly', 'total_revenue', 'not_null', {}),
    ('revenue_by_category_monthly', 'total_revenue', 'positive_amount', {}),
    ('revenue_by_category_monthly', 'total_orders', 'not_null', {}),
    ('revenue_by_category_monthly', 'load_ts', 'not_null', {}),
    ('revenue_edge_cases', 'order_month', 'not_null', {}),
    ('revenue_edge_cases', 'category_name', 'not_null', {}),
    ('revenue_edge_cases', 'payment_method', 'not_null', {}),
    ('revenue_edge_cases', 'pct_revenue_by_payment', 'accepted_range', {'min_value': 0, 'max_value': 100}),
    ('revenue_edge_cases', 'load_ts', 'not_null', {}),
    ('customer_segments', None, 'grain_is_unique', {'grain_columns': ['customer_id']}),
    ('customer_segments', 'customer_id', 'unique', {}),
    ('customer_segments', 'customer_id', 'not_null', {}),
    ('customer_segments', 'customer_name', 'not_null', {}),
    ('customer_segments', 'customer_tier', 'not_null', {}),
    ('customer_segments', 'customer_tier', 'accepted_values', {'values': ['High Value', 'Medium Value', 'Low Value']}),
    ('customer_segments', 'total_orders', 'not_null', {}),
    ('customer_segments', 'total_purchase_amount', 'not_null', {}),
    ('customer_segments', 'load_ts', 'not_null', {}),
    ('payment_analysis', 'payment_method', 'unique', {}),
    ('payment_analysis', 'payment_method', 'not_null', {}),
    ('payment_analysis', 'total_revenue', 'not_null', {}),
    ('payment_analysis', 'total_revenue', 'positive_amount', {}),
    ('payment_analysis', 'avg_order_value', 'not_null', {}),
    ('payment_analysis', 'total_orders', 'not_null', {}),
    ('payment_analysis', 'pct_of_total_revenue', 'accepted_range', {'min_value': 0, 'max_value': 100}),
    ('payment_analysis', 'load_ts', 'not_null', {}),
    ('flagged_orders', 'order_id', 'unique', {}),
    ('flagged_orders', 'order_id', 'not_null', {}),
    ('flagged_orders', 'order_date', 'not_null', {}),
    ('flagged_orders', 'order_amount', 'not_null', {}),
    ('flagged_orders', 'order_amount', 'positive_amount', {}),
    ('flagged_orders', 'discount_applied', 'not_null', {}),
    ('flagged_orders', 'shipping_cost', 'not_null', {}),
    ('flagged_orders', 'load_ts', 'not_null', {}),
    ('seasonal_patterns', None, 'grain_is_unique', {'grain_columns': ['category_name', 'order_month']}),
    ('seasonal_patterns', 'category_name', 'not_null', {}),
    ('seasonal_patterns', 'order_month', 'not_null', {}),
    ('seasonal_patterns', 'monthly_revenue', 'not_null', {}),
    ('seasonal_patterns', 'coefficient_of_variation', 'not_null', {}),
    ('seasonal_patterns', 'is_best_month', 'not_null', {}),
    ('seasonal_patterns', 'is_worst_month', 'not_null', {}),
    ('seasonal_patterns', 'load_ts', 'not_null', {}),
    ('daily_revenue', 'order_date', 'unique', {}),
    ('daily_revenue', 'order_date', 'not_null', {}),
    ('daily_revenue', 'total_revenue', 'not_null', {}),
    ('daily_revenue', 'total_orders', 'not_null', {}),
    ('daily_revenue', 'load_ts', 'not_null', {}),
)

ROW_LEVEL = {"not_null", "accepted_range", "valid_fraction", "no_future_dates"}


def _row_condition(check: str, column: str, args: dict, params: RunParams):
    c = F.col(column)
    if check == "not_null":
        return c.isNull()
    if check == "accepted_range":
        cond = F.lit(False)
        if args.get("min_value") is not None:
            cond = cond | (c < F.lit(args["min_value"]))
        if args.get("max_value") is not None:
            cond = cond | (c > F.lit(args["max_value"]))
        return cond
    if check == "valid_fraction":
        return (c < 0) | (c > 1)
    if check == "no_future_dates":
        return c.cast("date") > F.date_add(F.lit(params.run_date), int(args.get("grace_days", 0)))
    raise ValueError(check)


def _groups(check: str, column: str | None, args: dict) -> tuple[Column, list[str], int] | None:
    """For a check that counts groups of equal rows: which rows it looks at, what makes them equal,
    and from how many equal rows on a group is a violation. None for any other check."""
    c = F.col(column) if column else None
    if check == "unique":
        return c.isNotNull(), [column], 2
    if check == "accepted_values":
        return c.isNotNull() & ~c.isin(list(args["values"])), [column], 1
    if check == "positive_amount":
        return c <= 0, [column], 1
    if check == "values_not_blank":
        return C.is_blank(c, args.get("additional_values", ())), [column], 1
    if check == "grain_is_unique":
        return F.lit(True), list(args["grain_columns"]), 2
    if check == "no_duplicate_surrogate_keys":
        return F.lit(True), [column, args["natural_key"]], 2
    return None


def _group_counts(df: DataFrame, items: list[tuple[int, Column, list[str], int]]) -> dict[int, int]:
    """Violating groups of all grouped checks of a table, from one scan and one shuffle.

    Each check turns the rows it looks at into (check, values) pairs, which are counted together.
    """
    entries = [
        F.when(rows, F.struct(F.lit(i).alias("i"), F.lit(least).alias("least"), F.array(*[F.col(k).cast("string") for k in keys]).alias("key")))
        for i, rows, keys, least in items
    ]
    found = df.select(F.explode(F.array(*entries)).alias("e")).where("e IS NOT NULL").select("e.*")
    groups = found.groupBy("i", "least", "key").count().where("count >= least").groupBy("i").count()
    return {i: 0 for i, *_ in items} | {r["i"]: r["count"] for r in groups.collect()}


def _violations(check: str, table: str, column: str | None, args: dict, tables: Mapping[str, DataFrame],
                params: RunParams) -> DataFrame:
    df = tables[table]
    if check == "unique":
        return C.check_unique(df, column)
    if check == "accepted_values":
        return C.check_accepted_values(df, column, args["values"])
    if check == "positive_amount":
        return C.check_positive_amount(df, column)
    if check == "values_not_blank":
        return C.check_values_not_blank(df, column, args.get("additional_values", ()))
    if check == "null_rate":
        return C.check_null_rate(df, column, args.get("max_null_pct", 0), args.get("min_row_threshold", 1))
    if check == "no_null_surrogate_keys":
        return C.check_no_null_surrogate_keys(df, column)
    if check == "no_duplicate_surrogate_keys":
        return C.check_no_duplicate_surrogate_keys(df, column, args["natural_key"])
    if check == "grain_is_unique":
        return C.check_grain_is_unique(df, args["grain_columns"])
    if check == "metric_consistency":
        return C.check_metric_consistency(df, column, F.expr(args["expression"]), args.get("tolerance", 0.01))
    if check == "freshness":
        return C.check_freshness(df, column, params.load_ts(), args.get("warn_after_hours", 24),
                                 args.get("error_after_hours", 48))
    if check == "row_count_match_by_date":
        # Raw rows against the silver table, with the raw text date read leniently.
        return C.check_row_count_match_by_date(
            tables["bronze_sales_fact"], C.lenient_period(column), df, args["compare_col"],
            args.get("date_part", "day"), args.get("threshold_pct", 0))
    if check == "no_data_loss":
        return C.check_no_data_loss(
            df, column, tables["bronze_sales_fact"], C.lenient_period(args["source_col"]),
            args.get("date_part", "day"), args.get("tolerance_pct", 0))
    if check == "sum_threshold":
        return C.check_sum_threshold(df, column, args["group_col"], args.get("min_value"), args.get("max_value"),
                                     args.get("date_col"), args.get("date_part", "month"),
                                     args.get("allow_zero", True))
    raise ValueError(f"unknown check {check}")


def check_suite_report(tables: Mapping[str, DataFrame], params: RunParams,
                       declared=DECLARED_CHECKS, max_concurrent_jobs: int = 8) -> DataFrame:
    """One row per check instance: table, column, check, arguments, violations and status.

    ``violations`` counts the rows the check returns (violating rows for row-level
    checks, violating values or groups for grouped ones); ``status`` is ``pass``
    when it is 0 and ``fail`` otherwise. A table is scanned once for all its row-level checks and
    once for all that count groups of equal rows; the few others run on their own. These jobs run
    concurrently, and only one number per instance reaches the Spark driver.
    """
    fused: dict[str, list[tuple[int, str, str, dict]]] = {}
    grouped: dict[str, list[tuple[int, Column, list[str], int]]] = {}
    single: list[tuple[int, DataFrame]] = []
    for i, (table, column, check, args) in enumerate(declared):
        if check in ROW_LEVEL:
            fused.setdefault(table, []).append((i, column, check, args))
        elif groups := _groups(check, column, args):
            grouped.setdefault(table, []).append((i, *groups))
        else:
            single.append((i, _violations(check, table, column, args, tables, params)))

    def fused_counts(table: str) -> dict[int, int]:
        items = fused[table]
        row = tables[table].agg(
            *[F.count_if(_row_condition(check, column, args, params)).alias(f"c{i}") for i, column, check, args in items]
        ).first()
        return {i: int(row[f"c{i}"]) for i, _, _, _ in items}

    counts: dict[int, int] = {}
    with ThreadPoolExecutor(max_workers=max_concurrent_jobs) as pool:
        jobs = [pool.submit(_group_counts, tables[t], items) for t, items in grouped.items()]
        jobs += [pool.submit(fused_counts, t) for t in fused]
        single_jobs = {i: pool.submit(df.count) for i, df in single}
        for job in jobs:
            counts.update(job.result())
        for i, job in single_jobs.items():
            counts[i] = int(job.result())

    spark = next(iter(tables.values())).sparkSession
    rows = [
        (t, c, k, repr(a) if a else None, counts[i], "pass" if counts[i] == 0 else "fail")
        for i, (t, c, k, a) in enumerate(declared)
    ]
    schema = ("table_name string, column_name string, check_name string, arguments string, "
              "violations bigint, status string")
    return spark.createDataFrame(rows, schema)
