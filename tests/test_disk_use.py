"""Builds keep on disk only what is still read."""

import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.params import RunParams
from ledgerline.plans import pipeline as P
from ledgerline.plans.store import TableStore, brief_shuffles
from ledgerline.sources.raw import SALES_COLUMNS
from tests.fixture import SALES_ROWS, frame, raw_tables


def _shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [folder.getPath() for folder in manager.localDirs()]
    return {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_a_write_leaves_no_shuffle_files(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    before = _shuffle_files(spark)
    store.stage("numbers", spark.range(1000).withColumn("half", F.col("id") / 2), ["half"])
    # They are deleted in the background.
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before


def test_the_session_setting_is_restored(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with brief_shuffles(spark):
        with brief_shuffles(spark):
            pass
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == "false"


def test_builds_leave_no_staged_copies(spark, scratch_dir):
    params, raw = RunParams(run_ts="2025-01-06 06:00:00"), raw_tables(spark, sales=SALES_ROWS[:2])
    store = TableStore(spark, f"{scratch_dir}/plain")
    P.full_build(raw, store, params, run_checks=False)
    P.incremental_build(raw, frame(spark, SALES_ROWS[:1], SALES_COLUMNS), store, params.at("2025-01-07 06:00:00"))
    assert not list(Path(store.root).glob("staging/*"))


def test_guarded_loads_leave_no_staged_copies(spark, scratch_dir):
    params, raw = RunParams(run_ts="2025-01-06 06:00:00"), raw_tables(spark, sales=SALES_ROWS[:2])
    store = TableStore(spark, f"{scratch_dir}/guarded")
    P.guarded_build(raw, store, params)
    P.quarantine_release(frame(spark, SALES_ROWS[:1], SALES_COLUMNS), store, params.at("2025-01-07 06:00:00"))
    assert not list(Path(store.root).glob("staging/*"))


def test_drop_file_loads_leave_no_staged_copies(spark, scratch_dir):
    params = RunParams(run_ts="2025-01-06 06:00:00")
    store = TableStore(spark, f"{scratch_dir}/landing")
    P.full_build(raw_tables(spark, sales=SALES_ROWS[:2]), store, params, run_checks=False)
    line = "O9,P1,C1,2024-05-01,10.00,1,paypal,0,0,2024-05-01 10:00:00"  # made up for the test
    lines = spark.createDataFrame([("a.csv", 1, ",".join(SALES_COLUMNS)), ("a.csv", 2, line)], "file_name string, line_number bigint, line string")
    assert P.landing_build(lines, store, params.at("2025-01-07 06:00:00")).first().merged_orders == 1
    assert not list(Path(store.root).glob("staging/*"))
