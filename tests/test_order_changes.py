"""Order versions and the streamed table, from changes that arrive in any order. All orders are made up."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.history import version_history
from ledgerline.plans.store import TableStore
from ledgerline.streaming.sales_ingest import FEED_SCHEMA, SalesStream, replay_changes


def versions_in_order(changes):
    """What ``version_history`` should give, one order and one change at a time."""
    found = []
    for key in {c[0] for c in changes}:
        mine = sorted((c for c in changes if c[0] == key), key=lambda c: c[2])
        starts = [c for i, c in enumerate(mine) if i == 0 or mine[i - 1][1] != c[1]]
        ends = [c[2] for c in starts[1:]] + [None]
        found += [(key, c[1], n + 1, c[2], end, end is None) for n, (c, end) in enumerate(zip(starts, ends))]
    return sorted(found, key=str)


@pytest.mark.parametrize("span", [1, 3, 1000])
def test_versions_equal_a_plain_walk_over_the_changes(spark, span):
    rng = random.Random(span)
    # One order has most changes; amounts repeat, return and go missing.
    changes = [(rng.choice(["O1", "O1", "O1", "O2", "O3"]), rng.choice([None, "1", "2"]), seq)
               for seq in rng.sample(range(400), 150)]
    df = spark.createDataFrame(changes, "order_sk string, order_amount string, arrival_seq long")
    got = version_history(df, tracked=("order_amount",), span=span).drop("arrival_seq").collect()
    assert sorted(map(tuple, got), key=str) == versions_in_order(changes)


def order(order_id, amount, seq, date="2024-05-01"):
    return (order_id, "P1", "C1", date, amount, "1", "paypal", "0", "0", "2024-05-01 10:00:00", None, seq)


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), FEED_SCHEMA)


def amounts(table):
    return {r.order_id: r.order_amount for r in table.current().collect()}


def test_nothing_is_lost_when_commits_and_compactions_overlap(spark, scratch_dir, monkeypatch):
    """All writers see the same last commit number, as if each had read it before the others wrote."""
    monkeypatch.setattr(TableStore, "last_commit_id", lambda self: 0)
    table = SalesStream(spark, f"{scratch_dir}/overlap")
    table.apply_batch(feed(spark, order("O1", "1.00", 1)), 0, stream_id="a")
    stage, meanwhile = TableStore.stage, []

    def stage_while_others_write(store, name, df, *rest):
        if name == "sales_base" and not meanwhile:
            meanwhile.append(name)
            table.apply_batch(feed(spark, order("O2", "2.00", 2)), 1, stream_id="a")
            table.compact()
            table.apply_batch(feed(spark, order("O3", "3.00", 3), order("O1", "5.00", 4)), 0, stream_id="b")
        return stage(store, name, df, *rest)

    monkeypatch.setattr(TableStore, "stage", stage_while_others_write)
    table.compact()
    want = {"O1": Decimal("5.00"), "O2": Decimal("2.00"), "O3": Decimal("3.00")}
    assert amounts(table) == want
    assert table.daily_totals().first().total_revenue == Decimal("10.00")
    monkeypatch.undo()
    table.compact()
    assert not table.has_open_changes() and not table.compact()
    assert amounts(table) == want
    assert table.daily_totals().first().total_revenue == Decimal("10.00")


def test_an_older_change_after_a_compaction_has_no_effect(spark, scratch_dir):
    table = SalesStream(spark, f"{scratch_dir}/late")
    table.apply_batch(feed(spark, order("O1", None, 9)), 0)
    table.compact()
    table.apply_batch(feed(spark, order("O1", "4.00", 3), order("O2", "6.00", 4, date=None)), 1)
    assert amounts(table) == {"O1": None, "O2": Decimal("6.00")}
    assert [tuple(r) for r in table.daily_totals().select("total_revenue", "total_orders").collect()] == [(None, 1)]


def test_replayed_log_ends_with_the_latest_change_of_each_order(spark, scratch_dir):
    changes = [order(f"O{seq % 7}", f"{seq}.00", seq) for seq in range(60)] + [order(None, "1.00", 99)]
    random.Random(1).shuffle(changes)
    table = replay_changes(feed(spark, *changes), f"{scratch_dir}/replay")
    assert not table.has_open_changes()
    got = table.current(with_sequence=True)
    assert {r.order_id: r.arrival_seq for r in got.collect()} == {f"O{i}": max(s for s in range(60) if s % 7 == i) for i in range(7)}
    assert got.where(F.col("order_amount") != F.col("arrival_seq")).isEmpty()
