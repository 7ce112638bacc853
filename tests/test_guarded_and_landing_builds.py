"""Builds that hold back bad rows and that load drop files. All rows are made up."""

from decimal import Decimal

from ledgerline.params import RunParams
from ledgerline.plans import pipeline as P
from ledgerline.plans.store import TableStore
from ledgerline.sources.raw import SALES_COLUMNS, raw_schema
from tests.fixture import frame, raw_tables

PARAMS = RunParams(run_ts="2025-01-06 06:00:00")


def sale(order_id, date="2024-05-01", amount="10.00", quantity="1", method="paypal", discount="0", shipping="0"):
    return (order_id, "P1", "C1", date, amount, quantity, method, discount, shipping, "2024-05-01 10:00:00")


def test_guarded_build_splits_rows_and_reports_only_sound_ones(spark, scratch_dir):
    sales = [
        sale("O1"), sale("O1"),                      # identical rows count once
        sale("O2", amount="20.00", discount=None, shipping=None),
        sale("O3"), sale(" O3 ", amount="11.00"),    # same id after trimming
        sale("o2"),                                  # case matters: no duplicate
        sale(None, date=None, amount="abc", quantity=None, method=None),
        sale("O4", date="2025-01-07", amount="0", method="cheque", discount="1.5", shipping="-1"),
    ]
    store = TableStore(spark, f"{scratch_dir}/guarded")
    held = P.guarded_build(raw_tables(spark, sales=sales), store, PARAMS)
    assert {(r.order_id, r.order_amount): r.failed_checks for r in held.collect()} == {
        ("O3", "10.00"): ["duplicate_order"],
        (" O3 ", "11.00"): ["duplicate_order"],
        (None, "abc"): ["amount_missing", "date_missing", "order_id_missing", "payment_method", "quantity_missing"],
        ("O4", "0"): ["amount_not_positive", "date_future", "discount_range", "payment_method", "shipping_negative"],
    }
    assert held.columns == [*SALES_COLUMNS, "failed_checks", "quarantined_on", "is_resolved"]
    assert sorted(r.order_id for r in store.read("sales_fact").collect()) == ["O1", "O2", "o2"]
    assert store.read("daily_revenue").first().total_revenue == Decimal("40.00")

    # The next batch corrects O4, sends O3 in two versions again, and changes the published O2.
    batch = [(*sale("O4", amount="7.00"), "NEW"), (*sale("O3"), None), (*sale("O3", amount="5.00"), None), (*sale(" O2", amount="21.00"), None)]
    batch = spark.createDataFrame(batch, raw_schema((*SALES_COLUMNS, "promo_code")))
    held = P.quarantine_release(batch, store, PARAMS.at("2025-01-07 06:00:00")).collect()
    assert sorted((str(r.quarantined_on), str(r.order_id), r.is_resolved) for r in held) == [
        ("2025-01-06", " O3 ", False), ("2025-01-06", "None", False), ("2025-01-06", "O3", False), ("2025-01-06", "O4", True),
        ("2025-01-07", "O3", False), ("2025-01-07", "O3", False),
    ]
    published = {r.order_id: (r.order_amount, r.promo_code) for r in store.read("sales_fact").collect()}
    assert published == {"O1": (Decimal("10.00"), None), "O2": (Decimal("21.00"), None), "o2": (Decimal("10.00"), None), "O4": (Decimal("7.00"), "NEW")}
    assert store.read("daily_revenue").first().total_revenue == Decimal("48.00")


def test_restatement_tells_corrections_from_new_orders(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/restated")
    raw = raw_tables(spark, sales=[sale("O1"), sale("O2", date="2024-06-01"), sale("O3", date="2024-07-01")])
    P.full_build(raw, store, PARAMS, run_checks=False)
    before = store.last_commit_id()
    batch = frame(spark, [sale("O1", date="2024-06-02", amount="4.00"), sale("N1", date="2024-06-03", amount="100.00")], SALES_COLUMNS)
    P.incremental_build(raw, batch, store, PARAMS.at("2025-01-07 06:00:00"))
    changed = P.revenue_restatement(store, before, store.last_commit_id()).collect()
    assert {str(r.order_month): tuple(str(x) for x in r[2:]) for r in changed} == {
        "2024-05-01": ("10.00", "None", "1", "0", "0.00", "-10.00"),
        "2024-06-01": ("10.00", "114.00", "1", "3", "100.00", "4.00"),
    }
