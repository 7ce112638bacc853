"""Sales rows in compact form: nothing is lost, and what joins and sorts move is smaller."""

from pyspark.sql import functions as F

from ledgerline.operators import bronze as B
from ledgerline.operators import silver as S
from ledgerline.params import RunParams
from ledgerline.plans import pipeline as P
from ledgerline.plans.store import TableStore
from ledgerline.sources.raw import SALES_COLUMNS
from tests.fixture import SALES_ROWS, frame

PARAMS = RunParams(run_ts="2025-01-06 06:00:00")
# Made up for the test: padded, missing and unreadable values, and ids that read NULL.
ODD_ROWS = [
    (" O1 ", " P1", "C1 ", "2024-01-07", "100.005", "2", "paypal", "0.3", "1", None),
    ("  ", None, None, "soon", "much", "few", None, None, None, None),
    ("NULL", "NULL", "NULL", "2024-02-29", "-1", "-3", "", "9", "-2", "2024-02-30"),
]


def typed(spark):
    return S.silver_sales_fact(B.bronze(frame(spark, SALES_ROWS + ODD_ROWS, SALES_COLUMNS), PARAMS), PARAMS)


def test_expanding_restores_every_row(spark):
    sales = typed(spark).withColumn("promo_code", F.lit("VIP20"))
    again = S.expand_sales(S.compact_sales(sales))
    assert again.dtypes == sales.dtypes
    assert sorted(map(str, again.collect())) == sorted(map(str, sales.collect()))


def test_short_keys_tell_the_same_rows_apart(spark):
    pairs = typed(spark).select("order_sk", "order_id", F.col("order_sk").alias("full"))
    short = {(r.full, r.order_sk) for r in pairs.select(S.short_key("order_sk", "order_id").alias("order_sk"), "full").collect()}
    assert len(short) == len({full for full, _ in short}) == len({key for _, key in short}) == 8


def test_stored_sales_are_sorted_without_hashed_keys(spark, scratch_dir, monkeypatch):
    """Hashed keys and derived columns made up two thirds of what the sort by storage layout moved."""
    seen, sort = [], P.clustered
    monkeypatch.setattr(P, "clustered", lambda df, *args: seen.append(df) or sort(df, *args))
    sales, store = typed(spark), TableStore(spark, scratch_dir)
    store.commit([P.stage_table(store, "sales_fact", sales)])
    assert sorted(map(str, store.read("sales_fact").collect())) == sorted(map(str, sales.collect()))
    assert "order_month" not in seen[0].columns
    assert seen[0].where("order_id = 'O2'").first().order_sk == "O2"
