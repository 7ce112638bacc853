"""Scheduled warehouse runs: full build, incremental build, gold refresh and one-report runs.

Every run stages its tables as new snapshots and publishes them with one commit
(see ``store``), so readers see either the previous run's tables or this run's,
never a mix. Intermediate results that several reports reuse (the enriched view)
are written once to the run's staging folder under the warehouse root and read
back, which cuts the lineage instead of recomputing the star join per report.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import lenient_timestamp, validate_window
from ledgerline.operators import bronze as B
from ledgerline.operators import gold as G
from ledgerline.operators import guard
from ledgerline.operators import incremental as I
from ledgerline.operators import silver as S
from ledgerline.params import RunParams
from ledgerline.plans import layers as L
from ledgerline.plans.store import Snapshot, TableStore, brief_shuffles, clustered, write_table
from ledgerline.plans.suite import check_suite_report
from ledgerline.sources.landing import parse_landing_lines

SILVER_TABLES = ("sales_fact", "customers", "products", "product_category")
GOLD_TABLES = (
    "revenue_by_category_monthly",
    "revenue_edge_cases",
    "customer_segments",
    "payment_analysis",
    "flagged_orders",
    "seasonal_patterns",
    "daily_revenue",
)

#: Ids of the customers whose names and addresses were erased.
ERASED = "erased_customers"

# Storage layout per table. A low-cardinality leading key is followed by a
# high-cardinality one so that range partitioning never puts all rows of one
# status or tier into a single file.
CLUSTER_BY: dict[str, tuple[str, ...]] = {
    "sales_fact": ("order_date", "customer_id", "order_sk"),
    "customers": ("status", "customer_id"),
    "product_category": ("category_name", "product_id"),
    "revenue_by_category_monthly": ("order_month", "category_name"),
    "revenue_edge_cases": ("order_month", "category_name"),
    "customer_segments": ("customer_tier", "customer_id"),
    "flagged_orders": ("order_date", "order_id"),
    "seasonal_patterns": ("category_name", "order_year"),
    "daily_revenue": ("order_date",),
}

# Columns of the enriched view that the gold reports read.
REPORT_COLUMNS = (
    "order_sk",
    "order_id",
    "customer_id",
    "order_date",
    "order_month",
    "order_amount",
    "order_quantity",
    "discount_applied",
    "shipping_cost",
    "payment_method",
    "customer_name",
    "product_name",
    "category_name",
)


@dataclass(frozen=True)
class RunResult:
    tables: DataFrame
    checks: DataFrame | None = None


def _materialise(store: TableStore, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the run's staging folder and read it back."""
    path = store.new_folder(f"staging/{label}-")
    write_table(df, path)
    return store.spark.read.parquet(path)


def _drop_copies(store: TableStore, *labels: str) -> None:
    """Delete the staged copies with these labels, once nothing reads them any more."""
    store.remove([path for label in labels for path in store.written(f"staging/{label}-")])


def gold_frames(enriched: DataFrame, customers: DataFrame, params: RunParams) -> dict[str, DataFrame]:
    return {
        "revenue_by_category_monthly": G.revenue_by_category_monthly(enriched, params),
        "revenue_edge_cases": G.revenue_edge_cases(enriched, params),
        "customer_segments": G.customer_segments(enriched, customers, params),
        "payment_analysis": G.payment_analysis(enriched, params),
        "flagged_orders": G.flagged_orders(enriched, params),
        "seasonal_patterns": G.seasonal_patterns(enriched, params),
        "daily_revenue": G.daily_revenue(enriched, params),
    }


# Independent tables of one layer are written by concurrent Spark jobs, so small
# reports do not leave most task slots idle while each waits for its own job.
MAX_CONCURRENT_WRITES = 4


def _stage_compact_sales(store: TableStore, compact: DataFrame) -> Snapshot:
    return store.stage("sales_fact", S.expand_sales(clustered(compact, CLUSTER_BY["sales_fact"])))


def stage_table(store: TableStore, name: str, df: DataFrame) -> Snapshot:
    """Write a table in its storage layout. Sales rows, the most by far, are compact while they are sorted."""
    if name == "sales_fact":
        return _stage_compact_sales(store, S.compact_sales(df))
    return store.stage(name, df, CLUSTER_BY.get(name, ()))


def _stage_all(store: TableStore, frames: Mapping[str, DataFrame]) -> dict[str, Snapshot]:
    with brief_shuffles(store.spark), ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(stage_table, store, name, df) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def _stage_merged_sales(store: TableStore, batch: DataFrame, key: str = "order_sk") -> Snapshot:
    """Write the stored sales table with a typed batch merged into it by ``key``."""
    stored = S.compact_sales(store.read("sales_fact"))
    return _stage_compact_sales(store, I.merge_schema_evolution(stored, S.compact_sales(batch), key, validate=False))


def _read_staged(store: TableStore, staged: Mapping[str, Snapshot]) -> dict[str, DataFrame]:
    return {name: store.spark.read.parquet(s.path) for name, s in staged.items()}


def _counts(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    rows = [(name, df.count()) for name, df in frames.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _silver_tables(silver: L.Tables, store: TableStore) -> dict[str, DataFrame]:
    """The silver tables by name; customers whose data the store has erased stay without it."""
    customers = silver.customers
    if store.exists(ERASED):
        customers = without_personal_data(customers, store.read(ERASED))
    return {
        "sales_fact": silver.sales,
        "customers": customers,
        "products": silver.products,
        "product_category": silver.product_category,
    }


def _enriched_for_reports(store: TableStore, stored: Mapping[str, DataFrame]) -> DataFrame:
    tables = L.Tables(stored["sales_fact"], stored["customers"], stored["products"], stored["product_category"])
    enriched = L.enriched_view(tables, short_keys=True).select(*REPORT_COLUMNS)
    return _materialise(store, G.mark_repeated_orders(enriched), "sales_enriched")


def _stage_reports(store: TableStore, stored: Mapping[str, DataFrame], params: RunParams) -> dict[str, Snapshot]:
    """The seven gold reports of the given silver tables, written but not yet committed."""
    reports = _stage_all(store, gold_frames(_enriched_for_reports(store, stored), stored["customers"], params))
    _drop_copies(store, "sales_enriched")
    return reports


def full_build(raw: L.Tables, store: TableStore, params: RunParams, run_checks: bool = True) -> RunResult:
    """Bronze → silver → enriched → gold, then the declared checks; all 11 tables commit together."""
    validate_window(params.start_date, params.end_date)
    bronze = L.bronze_layer(raw, params)
    silver_staged = _stage_all(store, _silver_tables(L.silver_layer(bronze, params), store))
    silver = _read_staged(store, silver_staged)
    enriched = _enriched_for_reports(store, silver)
    gold_staged = _stage_all(store, gold_frames(enriched, silver["customers"], params))
    store.commit(list(silver_staged.values()) + list(gold_staged.values()), tag=f"full_build {params.run_ts}")
    written = {**silver, **_read_staged(store, gold_staged)}
    checks = None
    if run_checks:
        bound = {
            "raw_sales_fact": raw.sales,
            "raw_customers": raw.customers,
            "raw_products": raw.products,
            "raw_product_category": raw.product_category,
            "bronze_sales_fact": bronze.sales,
            "bronze_customers": bronze.customers,
            "bronze_products": bronze.products,
            "bronze_product_category": bronze.product_category,
            "sales_enriched": enriched,
            **written,
        }
        with brief_shuffles(store.spark):
            checks = _materialise(store, check_suite_report(bound, params), "check_suite_report")
    _drop_copies(store, "sales_enriched")
    return RunResult(_counts(store.spark, written), checks)


def build_silver(raw: L.Tables, store: TableStore, params: RunParams) -> dict[str, DataFrame]:
    """Only the silver layer, committed as one unit."""
    staged = _stage_all(store, _silver_tables(L.silver_layer(L.bronze_layer(raw, params), params), store))
    store.commit(list(staged.values()), tag=f"silver {params.run_ts}")
    return _read_staged(store, staged)


def silver_refresh(raw: L.Tables, store: TableStore, params: RunParams) -> RunResult:
    """Replace the four silver tables and leave the gold reports as they are."""
    return RunResult(_counts(store.spark, build_silver(raw, store, params)))


def stage_sales_batch(batch_raw: DataFrame, store: TableStore, params: RunParams,
                      watermark_col: str = "load_ts") -> DataFrame:
    """Type a raw sales batch for merging and write it to staging.

    Rows identical in every raw column count once; keys must be unique. By default the
    high-water mark is the load time, which all rows of a run share: the whole batch passes,
    also when an earlier batch had the same run time, and a run time before the stored one
    raises ``ValueError``, as its rows would replace newer ones. With another
    ``watermark_col`` only rows newer than the stored table's latest pass.

    The staged copy is read back, so the merge and its checks read one fixed batch.
    """
    bronze = B.bronze(I.distinct_batch(batch_raw, batch_raw.columns), params)
    target = store.read("sales_fact") if store.exists("sales_fact") else None
    if watermark_col == "load_ts":
        if target is not None and not target.where(F.col("load_ts") > F.lit(params.run_ts).cast("timestamp_ntz")).isEmpty():
            raise ValueError(f"the stored sales table was loaded after this run's time, {params.run_ts}")
    else:
        bronze = I.incremental_filter(bronze, target, lenient_timestamp(watermark_col), watermark_col)
    typed = S.silver_sales_fact(bronze, params, keep_extra_columns=True)
    staged = _materialise(store, typed, "sales_batch")
    I.assert_unique_keys(staged, "order_sk")
    return staged


def merge_sales_batch(batch_raw: DataFrame, store: TableStore, params: RunParams) -> Snapshot:
    """Stage the merged sales table (schema evolution included) without committing it."""
    batch = stage_sales_batch(batch_raw, store, params)
    merged = _stage_merged_sales(store, batch)
    _drop_copies(store, "sales_batch")
    return merged


def merge_sales(batch_raw: DataFrame, store: TableStore, params: RunParams) -> DataFrame:
    """Merge one batch into the stored sales table and commit it; all or nothing."""
    snap = merge_sales_batch(batch_raw, store, params)
    store.commit([snap], tag=f"merge {params.run_ts}")
    return store.read("sales_fact")


def incremental_build(raw: L.Tables, batch_raw: DataFrame, store: TableStore, params: RunParams) -> RunResult:
    """Merge a later sales batch by key, rebuild the dimensions and every gold report; one commit.

    A batch with two different rows for one key raises before anything is committed.
    """
    validate_window(params.start_date, params.end_date)
    sales_snap = merge_sales_batch(batch_raw, store, params)
    silver = L.silver_layer(L.bronze_layer(raw, params), params)
    dims = {k: v for k, v in _silver_tables(silver, store).items() if k != "sales_fact"}
    dim_staged = _stage_all(store, dims)
    stored = {"sales_fact": store.spark.read.parquet(sales_snap.path), **_read_staged(store, dim_staged)}
    gold_staged = _stage_reports(store, stored, params)
    store.commit([sales_snap, *dim_staged.values(), *gold_staged.values()], tag=f"incremental_build {params.run_ts}")
    return RunResult(_counts(store.spark, {**stored, **_read_staged(store, gold_staged)}))


def revenue_restatement(store: TableStore, before: int, after: int) -> DataFrame:
    """Which monthly category figures changed between two commits, and by what.

    ``before`` and ``after`` are commits of builds that stored the silver tables and the reports. Revenue
    of orders that the first one did not hold is new; the rest of the difference is corrections.
    """
    keys = ["order_month", "category_name"]
    old, new = (
        store.read("revenue_by_category_monthly", commit).select(*keys, F.col("total_revenue").alias(f"revenue_{side}"), F.col("total_orders").alias(f"orders_{side}"))
        for commit, side in ((before, "before"), (after, "after"))
    )
    tables = {name: store.read(name, after) for name in SILVER_TABLES}
    known = store.read("sales_fact", before).select("order_sk").distinct()
    tables["sales_fact"] = tables["sales_fact"].join(known, "order_sk", "left_anti")
    added = L.enriched_view(L.Tables(*(tables[name] for name in SILVER_TABLES)))
    added = added.groupBy(*keys).agg(F.sum("order_amount").alias("new_order_revenue"))

    # Groups are few; NULL months are a group of their own.
    columns = ("revenue_before", "revenue_after", "orders_before", "orders_after", "new_order_revenue")
    parts = [df.select(*keys, *[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]) for df in (old, new, added)]
    groups = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
    changed = ~F.col("revenue_before").eqNullSafe(F.col("revenue_after")) | ~F.col("orders_before").eqNullSafe(F.col("orders_after"))
    zero = F.lit(0).cast("decimal(38,2)")
    fresh = F.coalesce(F.col("new_order_revenue").cast("decimal(38,2)"), zero)
    correction = F.coalesce("revenue_after", zero) - F.coalesce("revenue_before", zero) - fresh
    return groups.where(changed).select(
        *keys,
        "revenue_before",
        "revenue_after",
        F.coalesce("orders_before", F.lit(0)).alias("orders_before"),
        F.coalesce("orders_after", F.lit(0)).alias("orders_after"),
        fresh.alias("new_order_revenue"),
        correction.cast("decimal(38,2)").alias("correction_revenue"),
    )


def gold_refresh(store: TableStore, params: RunParams) -> RunResult:
    """Rebuild the seven gold reports from the stored silver tables, which are only read."""
    validate_window(params.start_date, params.end_date)
    stored = {name: store.read(name) for name in SILVER_TABLES}
    staged = _stage_reports(store, stored, params)
    store.commit(list(staged.values()), tag=f"gold_refresh {params.run_ts}")
    return RunResult(_counts(store.spark, _read_staged(store, staged)))


def daily_revenue_window(store: TableStore, params: RunParams) -> DataFrame:
    """Replace the daily revenue table with totals for the run's window only.

    A reversed window raises before any data is read or written.
    """
    validate_window(params.start_date, params.end_date)
    stored = {name: store.read(name) for name in SILVER_TABLES}
    enriched = L.enriched_view(L.Tables(*(stored[name] for name in SILVER_TABLES)), short_keys=True)
    store.replace({"daily_revenue": G.daily_revenue(enriched, params)}, CLUSTER_BY, tag=f"daily_revenue {params.run_ts}")
    return store.read("daily_revenue")


def without_personal_data(customers: DataFrame, erased: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Set name and email address to NULL in all rows of the ``erased`` customer ids.

    These rows get the time ``load_ts``, if given; all others stay as they are.
    """
    marked = customers.join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
    changed = {"customer_name": F.lit(None), "customer_email": F.lit(None)}
    if load_ts is not None:
        changed["load_ts"] = load_ts
    return marked.select(*[F.when(F.col("_erased"), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in customers.columns])


@dataclass(frozen=True)
class Erasure:
    """The silver customers afterwards, and folders of earlier runs that still hold erased values."""

    customers: DataFrame
    remaining: list[str]


def erase_cancelled_customers(store: TableStore, params: RunParams) -> Erasure:
    """Erase the names and email addresses of cancelled customers from every stored table.

    A customer with any cancelled row loses them in all rows. The two reports that show names are
    rebuilt; revenue stays as it was. The erased ids are stored, and later builds keep these
    customers' data out. Older versions are removed, as are intermediate copies, where this store
    object has written them. Versions that other runs wrote are returned in ``remaining``, for
    whoever is allowed to delete them. Tables can then no longer be read as of those commits.
    """
    customers = store.read("customers")
    ids = customers.where("status = 'cancelled'").select("customer_id")
    if store.exists(ERASED):
        ids = ids.union(store.read(ERASED))
    erased = store.stage(ERASED, ids.distinct())
    changed = without_personal_data(customers, store.spark.read.parquet(erased.path), params.load_ts())
    staged = {"customers": store.stage("customers", changed, CLUSTER_BY["customers"])}

    tables = {name: store.read(name) for name in SILVER_TABLES} | _read_staged(store, staged)
    enriched = L.enriched_view(L.Tables(*(tables[name] for name in SILVER_TABLES)))
    staged |= _stage_all(store, {
        "customer_segments": G.customer_segments(enriched, tables["customers"], params),
        "flagged_orders": G.flagged_orders(enriched, params),
    })
    store.commit([erased, *staged.values()], tag=f"erase_cancelled_customers {params.run_ts}")

    current = {snapshot.path for snapshot in staged.values()}
    older = [s.path for name in staged for s in store.history(name) if s.path not in current]
    return Erasure(store.read("customers"), store.remove([*older, *store.written("staging/sales_enriched-")]))


QUARANTINE = "sales_quarantine"


def _quarantined(failed: DataFrame, params: RunParams) -> DataFrame:
    return failed.withColumns({"quarantined_on": F.lit(params.run_date), "is_resolved": F.lit(False)})


def guarded_build(raw: L.Tables, store: TableStore, params: RunParams) -> DataFrame:
    """A full build whose reports rest only on sales rows that pass every row check.

    Each distinct raw sales row goes either to the silver sales table or, as raw text with the
    names of its failed checks and the day of the load, to the quarantine table, which is returned.
    All 12 tables are committed together.
    """
    validate_window(params.start_date, params.end_date)
    judged = _materialise(store, guard.judge_sales(raw.sales, params), "judged_sales")
    passed = F.size("failed_checks") == 0
    sound = L.Tables(judged.where(passed).drop("failed_checks"), raw.customers, raw.products, raw.product_category)
    silver = L.silver_layer(L.bronze_layer(sound, params), params)
    held = _quarantined(judged.where(~passed), params)
    staged = _stage_all(store, {**_silver_tables(silver, store), QUARANTINE: held})
    _drop_copies(store, "judged_sales")
    reports = _stage_reports(store, _read_staged(store, staged), params)
    store.commit([*staged.values(), *reports.values()], tag=f"guarded_build {params.run_ts}")
    return store.read(QUARANTINE)


def landing_build(lines: DataFrame, store: TableStore, params: RunParams) -> DataFrame:
    """Load drop files into the stored sales table, rebuild every gold report and account for each file.

    ``lines`` holds the files as (file_name, line_number, line), as ``read_landing_files`` gives
    them. An order in the files replaces all stored rows with its key. If several lines hold the
    same order, the last line of the last file by name wins, so the result does not depend on the
    order of reading and loading the files again changes only the load time.

    Returns one row per file: parsed rows, quarantined lines, and the orders it contributed to the
    stored table with their revenue. That table and the quarantined lines are stored as well.
    """
    validate_window(params.start_date, params.end_date)
    parsed, malformed = parse_landing_lines(lines)
    typed = S.silver_sales_fact(B.bronze(parsed, params), params, keep_extra_columns=True)
    last = Window.partitionBy("order_sk").orderBy(F.desc("file_name"), F.desc("line_number"))
    winners = typed.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")
    batch = _materialise(store, winners, "landing_batch")

    stored = {name: store.read(name) for name in SILVER_TABLES}
    sales = _stage_merged_sales(store, batch.drop("file_name", "line_number"))
    stored["sales_fact"] = store.spark.read.parquet(sales.path)

    none, one = F.lit(0), F.lit(1)
    amount = F.lit(None).cast("decimal(18,2)")
    parts = [
        lines.select("file_name", none, none, none, amount),
        parsed.select("file_name", one, none, none, amount),
        malformed.select("file_name", none, one, none, amount),
        batch.select("file_name", none, none, one, "order_amount"),
    ]
    names = ("file_name", "loaded_rows", "quarantined_rows", "merged_orders", "merged_revenue")
    entries = parts[0].toDF(*names)
    for part in parts[1:]:
        entries = entries.unionByName(part.toDF(*names))
    files = entries.groupBy("file_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in names[1:4]],
        F.sum("merged_revenue").cast("decimal(38,2)").alias("merged_revenue"),
    )
    accounts = _stage_all(store, {"landing_quarantine": malformed, "landing_files": files})
    _drop_copies(store, "landing_batch")
    reports = _stage_reports(store, stored, params)
    store.commit([sales, *accounts.values(), *reports.values()], tag=f"landing_build {params.run_ts}")
    return store.read("landing_files")


def quarantine_release(batch: DataFrame, store: TableStore, params: RunParams) -> DataFrame:
    """The next guarded load: publish the sound rows of a batch, and keep the quarantine up to date.

    The store must hold the tables of a guarded build. Rows are judged within the batch alone. A
    sound row replaces the published one with its trimmed order id, or is added. Rows that fail join the
    quarantine, and quarantined rows of earlier loads whose order the batch corrects are marked as
    resolved. The published sales, the quarantine and the seven reports are committed together.
    """
    validate_window(params.start_date, params.end_date)
    judged = _materialise(store, guard.judge_sales(batch, params), "judged_batch")
    passed = F.size("failed_checks") == 0
    typed = S.silver_sales_fact(B.bronze(judged.where(passed).drop("failed_checks"), params), params, keep_extra_columns=True)
    sound = _materialise(store, typed, "sound_batch")
    stored = {name: store.read(name) for name in SILVER_TABLES}
    # Published ids are unique after trimming, though their keys hash the untrimmed text.
    sales = _stage_merged_sales(store, sound, "order_id")
    stored["sales_fact"] = store.spark.read.parquet(sales.path)

    corrected = sound.select(F.col("order_id").alias("_id"), F.lit(True).alias("_corrected"))
    earlier = store.read(QUARANTINE).join(corrected, F.trim("order_id") == F.col("_id"), "left")
    earlier = earlier.withColumn("is_resolved", F.col("is_resolved") | F.coalesce("_corrected", F.lit(False)))
    columns = [*batch.columns, "failed_checks", "quarantined_on", "is_resolved"]
    both = _quarantined(judged.where(~passed), params).unionByName(earlier.drop("_id", "_corrected"), allowMissingColumns=True)
    held = store.stage(QUARANTINE, both.select(*columns))
    _drop_copies(store, "judged_batch", "sound_batch")
    reports = _stage_reports(store, stored, params)
    store.commit([sales, held, *reports.values()], tag=f"quarantine_release {params.run_ts}")
    return store.read(QUARANTINE)

