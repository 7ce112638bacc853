"""One job per named query, each a function of ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``. Every job
runs at the fixed run time ``2025-01-06 06:00:00`` with default parameters, so
its result is reproducible; the operators underneath take any ``RunParams``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import lenient_timestamp, short_key, validate_window
from ledgerline.operators import analytics as A
from ledgerline.operators import bronze as B
from ledgerline.operators import gold as G
from ledgerline.operators import history as H
from ledgerline.operators import linking
from ledgerline.operators import purchasing as U
from ledgerline.operators import silver as S
from ledgerline.params import DEFAULT_RUN_TS, RunParams
from ledgerline.plans import layers as L
from ledgerline.plans import pipeline as P
from ledgerline.plans.store import TableStore, run_folder
from ledgerline.sources.raw import ACCEPTED_PAYMENT_METHODS, read_table
from ledgerline.streaming.sales_ingest import replay_changes

PARAMS = RunParams(run_ts=DEFAULT_RUN_TS)


def _raw(spark: SparkSession, base_dir: str) -> L.Tables:
    return L.load_raw(spark, base_dir)


def bronze_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.bronze_sales_fact(_raw(spark, base_dir).sales, PARAMS)


def bronze_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.bronze_customers(_raw(spark, base_dir).customers, PARAMS)


def bronze_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.bronze_products(_raw(spark, base_dir).products, PARAMS)


def bronze_product_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.bronze_product_category(_raw(spark, base_dir).product_category, PARAMS)


def silver_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.silver_from_raw(spark, base_dir, PARAMS).sales


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.silver_from_raw(spark, base_dir, PARAMS).customers


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.silver_from_raw(spark, base_dir, PARAMS).products


def silver_product_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.silver_from_raw(spark, base_dir, PARAMS).product_category


def sales_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.enriched_from_raw(spark, base_dir, PARAMS)


def revenue_by_category_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.revenue_by_category_monthly(L.enriched_from_raw(spark, base_dir, PARAMS, short_keys=True), PARAMS)


def revenue_edge_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.revenue_edge_cases(L.enriched_from_raw(spark, base_dir, PARAMS, short_keys=True), PARAMS)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = L.silver_from_raw(spark, base_dir, PARAMS)
    return G.customer_segments(L.enriched_view(silver, short_keys=True), silver.customers, PARAMS)


def payment_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.payment_analysis(L.enriched_from_raw(spark, base_dir, PARAMS, short_keys=True), PARAMS)


def flagged_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.flagged_orders(L.enriched_from_raw(spark, base_dir, PARAMS, short_keys=True), PARAMS)


def seasonal_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.seasonal_patterns(L.enriched_from_raw(spark, base_dir, PARAMS, short_keys=True), PARAMS)


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.daily_revenue(L.enriched_from_raw(spark, base_dir, PARAMS, short_keys=True), PARAMS)


# ---------------------------------------------------------------------------
# Data-quality checks bound to the warehouse tables.
# ---------------------------------------------------------------------------


def _silver(spark: SparkSession, base_dir: str) -> L.Tables:
    return L.silver_from_raw(spark, base_dir, PARAMS)


# ---------------------------------------------------------------------------
# Loads and whole runs. Each job writes into a new warehouse folder under the
# session's shared folder (``spark.checkpoint.dir``) and returns what it stored.
# ---------------------------------------------------------------------------

NEXT_RUN_TS = "2025-01-07 06:00:00"


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, run_folder(spark, label))


def _increment_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, L.INCREMENT_TABLE_NAME)


def full_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.full_build(_raw(spark, base_dir), _store(spark, "full_build"), PARAMS).tables


def check_suite_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.full_build(_raw(spark, base_dir), _store(spark, "check_suite"), PARAMS).checks


def incremental_build(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, "incremental_build")
    raw = _raw(spark, base_dir)
    P.full_build(raw, store, PARAMS, run_checks=False)
    return P.incremental_build(raw, _increment_raw(spark, base_dir), store, PARAMS.at(NEXT_RUN_TS)).tables


def gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, "gold_refresh")
    P.full_build(_raw(spark, base_dir), store, PARAMS, run_checks=False)
    return P.gold_refresh(store, PARAMS.at("2025-01-06 07:00:00")).tables


def daily_revenue_window_run(spark: SparkSession, base_dir: str) -> DataFrame:
    params = PARAMS.with_window("2024-06-01", "2024-06-30")
    validate_window(params.start_date, params.end_date)
    store = _store(spark, "daily_revenue_window")
    P.build_silver(_raw(spark, base_dir), store, PARAMS)
    return P.daily_revenue_window(store, params)


def silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the four silver tables of a full build an hour later and count their rows."""
    store = _store(spark, "silver_refresh")
    raw = _raw(spark, base_dir)
    P.full_build(raw, store, PARAMS, run_checks=False)
    return P.silver_refresh(raw, store, PARAMS.at("2025-01-06 07:00:00")).tables


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored customers after those who cancelled were erased from the tables of a full build."""
    store = _store(spark, "customer_erasure")
    P.full_build(_raw(spark, base_dir), store, PARAMS, run_checks=False)
    return P.erase_cancelled_customers(store, PARAMS.at(NEXT_RUN_TS)).customers


def guarded_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the reports from sound sales rows only and return the quarantined ones."""
    held = P.guarded_build(_raw(spark, base_dir), _store(spark, "guarded_build"), PARAMS)
    return held.drop("quarantined_on", "is_resolved")


def quarantine_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the later batch on top of a guarded build and return the quarantine of both loads."""
    store = _store(spark, "quarantine_release")
    P.guarded_build(_raw(spark, base_dir), store, PARAMS)
    return P.quarantine_release(_increment_raw(spark, base_dir), store, PARAMS.at(NEXT_RUN_TS))


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published monthly figures that the later batch changed, by corrections and by new orders."""
    store = _store(spark, "revenue_restatement")
    raw = _raw(spark, base_dir)
    P.full_build(raw, store, PARAMS, run_checks=False)
    before = store.last_commit_id()
    P.incremental_build(raw, _increment_raw(spark, base_dir), store, PARAMS.at(NEXT_RUN_TS))
    return P.revenue_restatement(store, before, store.last_commit_id())


def csv_files_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the raw tables as CSV files, build everything from these, and return the enriched sales."""
    store = _store(spark, "csv_files_build")
    L.write_raw_files(_raw(spark, base_dir), f"{store.root}/csv")
    P.full_build(L.load_raw_files(spark, f"{store.root}/csv"), store, PARAMS, run_checks=False)
    return L.enriched_view(L.Tables(*(store.read(name) for name in P.SILVER_TABLES)))


def landing_files_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge a day's drop files into the tables of a full build and account for each file."""
    store = _store(spark, "landing_files_build")
    P.full_build(_raw(spark, base_dir), store, PARAMS, run_checks=False)
    return P.landing_build(read_table(spark, base_dir, L.LANDING_LINES_TABLE_NAME), store, PARAMS.at(NEXT_RUN_TS))


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version that each order of the change log has had, and when it was valid."""
    changes = B.bronze(read_table(spark, base_dir, L.CHANGE_LOG_TABLE_NAME), PARAMS)
    typed = S.silver_sales_fact(changes, PARAMS, keep_extra_columns=True)
    return H.version_history(typed.select("order_sk", "order_id", *H.VERSION_COLUMNS, "arrival_seq")).select(
        "order_sk", "version", "order_id", *H.VERSION_COLUMNS, "valid_from_seq", "valid_to_seq", "is_current"
    )


def stream_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the change log into the sales table, folding its change sets meanwhile."""
    changes = read_table(spark, base_dir, L.CHANGE_LOG_TABLE_NAME)
    return replay_changes(changes, run_folder(spark, "stream_compaction")).current(with_sequence=True)


def _store_with_first_sales(spark: SparkSession, base_dir: str, label: str) -> TableStore:
    store = _store(spark, label)
    store.commit([P.stage_table(store, "sales_fact", silver_sales_fact(spark, base_dir))], tag="first load")
    return store


def restart_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store_with_first_sales(spark, base_dir, "restart_after_stop")
    batch = _increment_raw(spark, base_dir)
    P.merge_sales(batch, store, PARAMS.at(NEXT_RUN_TS))
    return P.merge_sales(batch, store, PARAMS.at("2025-01-07 07:00:00"))


def full_refresh_write(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, "full_refresh_write")
    first = L.silver_increment(spark, base_dir, PARAMS, keep_extra_columns=True)
    store.replace({"sales_fact": first}, tag="first contents")
    store.replace({"sales_fact": silver_sales_fact(spark, base_dir)}, tag="replacement")
    return store.read("sales_fact")


def clustered_write(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, "clustered_write")
    store.commit([P.stage_table(store, "sales_fact", silver_sales_fact(spark, base_dir))])
    return store.read("sales_fact")


# ---------------------------------------------------------------------------
# Landing files and further reports.
# ---------------------------------------------------------------------------


def revenue_by_tier_and_category(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = _silver(spark, base_dir)
    # The star join is written once and read for the tiers and for the revenue.
    columns = ("order_sk", "customer_id", "order_amount", "category_name")
    joined = _store(spark, "tiers").stage("sales_enriched", L.enriched_view(silver, short_keys=True).select(*columns))
    enriched = spark.read.parquet(joined.path)
    return A.revenue_by_tier_and_category(enriched, G.customer_segments(enriched, silver.customers, PARAMS))


def flagged_share_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.flagged_share_by_category_month(L.enriched_view(_silver(spark, base_dir)))


def unmatched_sales_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _silver(spark, base_dir)
    # Short keys on both sides match as the full ones do.
    sales = S.expand_sales(S.compact_sales(s.sales), short_keys=True)
    products, categories = (df.withColumn("product_sk", short_key("product_sk", "product_id")) for df in (s.products, s.product_category))
    customers = s.customers.withColumn("customer_sk", short_key("customer_sk", "customer_id"))
    return A.unmatched_sales_impact(sales, products, categories, customers)


def recategorised_revenue_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _silver(spark, base_dir)
    return A.recategorised_revenue_inflation(s.sales, s.product_category)


def cancelled_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _silver(spark, base_dir)
    return A.cancelled_customer_orders(s.sales, s.customers)


def late_rows_behind_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.late_rows_behind_watermark(_increment_raw(spark, base_dir), silver_sales_fact(spark, base_dir))


def customer_email_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.customer_email_conflicts(silver_customers(spark, base_dir))


def discontinued_products_still_selling(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _silver(spark, base_dir)
    return A.discontinued_products_still_selling(s.sales, s.product_category, PARAMS.run_date)


def payment_method_mapping_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payment_method_mapping_audit(_raw(spark, base_dir).sales)


def duplicate_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.duplicate_order_revenue(silver_sales_fact(spark, base_dir))


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_products_by_revenue(sales_enriched(spark, base_dir))


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct_customers_by_month(silver_sales_fact(spark, base_dir))


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_order_amount_quantiles(sales_enriched(spark, base_dir))


def customer_lifetime_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.customer_lifetime_cohorts(sales_enriched(spark, base_dir))


def subcategory_cross_sell(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.subcategory_cross_sell(sales_enriched(spark, base_dir))


def reorder_report(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _silver(spark, base_dir)
    return U.reorder_report(s.sales, s.product_category, PARAMS.run_date)


def supplier_profit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _silver(spark, base_dir)
    return U.supplier_profit_report(s.sales, s.product_category)


def category_name_normalisation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.category_name_normalisation_audit(_raw(spark, base_dir).product_category, silver_sales_fact(spark, base_dir))


def linked_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    s, store = _silver(spark, base_dir), _store(spark, "linked_accounts")

    def settle(df: DataFrame) -> DataFrame:
        return spark.read.parquet(store.stage("links", df).path)

    return linking.linked_customer_accounts(s.customers, L.enriched_view(s, short_keys=True), PARAMS, settle)


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's units per product, and the same forecast for the last full month as a test."""
    months = [_dt.date(2024, 12, 1), _dt.date(2025, 1, 1)]
    return U.product_demand_forecast(silver_sales_fact(spark, base_dir), months, PARAMS.run_date)
