"""Streaming upsert of order files into the silver sales table.

Order files arrive in a folder; a file-source stream reads them and each
micro-batch is handled by ``foreachBatch``:

1. rows with a NULL order id are dropped and the rest are typed exactly like the
   batch silver table (an extra ``promo_code`` column is kept as text);
2. within the micro-batch only the last row per ``order_sk`` survives, by the
   feed's delivery sequence ``arrival_seq`` (a file offset or broker offset);
3. the rows are appended as one change set in a commit tagged with the
   micro-batch id.

The table is merge-on-read: its current content is, per ``order_sk``, the change
with the highest ``arrival_seq``. A micro-batch therefore reads and writes only its
own rows, whatever the size of the table. Restarts are exactly-once: Spark's
checkpoint records which files each micro-batch consumed, and a micro-batch that
is replayed after a crash finds its tag already committed and writes nothing.

``compact`` folds the change sets into one snapshot when reads get slow. The commit
of a snapshot names every change set that it holds, so it may run beside any number
of streams and other compactions: whatever they commit meanwhile is not named, and
stays in the table as a change set of its own.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField

from ledgerline.functions import rounded_mean
from ledgerline.functions.arith import money
from ledgerline.operators import bronze as B
from ledgerline.operators import silver as S
from ledgerline.params import TS_FORMAT, RunParams
from ledgerline.plans.store import Snapshot, TableStore, write_table
from ledgerline.sources.raw import SALES_COLUMNS, raw_schema

SEQ = "arrival_seq"
CHANGES = "sales_changes"
BASE = "sales_base"
BASE_DAILY = "sales_base_daily"
FOLDED = "sales_changes_folded"

# Schema of the order files: the raw sales columns, the promo code, and the
# delivery sequence of each row in the feed.
FEED_SCHEMA = raw_schema(SALES_COLUMNS + ("promo_code",)).add(StructField(SEQ, LongType(), True))

STREAM_COLUMNS = S.SILVER_SALES_COLUMNS + ("promo_code",)


def _latest_per_key(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("order_sk").orderBy(F.col(SEQ).desc_nulls_last())
    last = S.compact_sales(df).select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1).drop("_rn")
    return S.expand_sales(last)


def _day_sums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """What ``rows`` add to each day's totals, or take away with ``sign`` -1."""
    return rows.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        (F.sum("order_amount") * sign).cast("decimal(38,2)").alias("amount"),
        (F.count("*") * sign).alias("orders"),
        (F.count("order_amount") * sign).alias("amounts"),
    )


@dataclass(frozen=True)
class _State:
    """The newest snapshot, if any, and the change sets that it does not hold."""

    base: str | None
    base_daily: str | None
    compaction: str
    open_changes: tuple[str, ...]


class SalesStream:
    """State of one streaming sales table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    # -- reads --------------------------------------------------------------
    def _state(self) -> _State:
        """Resolve one reading of the commit log (a few rows per commit, no data)."""
        log = self.store.log().where(F.col("table_name").isin(CHANGES, BASE, BASE_DAILY, FOLDED)).collect()
        changes = [r.path for r in sorted(log, key=lambda r: (r.commit_id, r.path)) if r.table_name == CHANGES]
        bases = [r for r in log if r.table_name == BASE]
        if not bases:
            return _State(None, None, "", tuple(changes))
        # Every snapshot is right together with the change sets that it lacks, so among
        # compactions that got the same number any will do.
        newest = max(bases, key=lambda r: (r.commit_id, r.tag))
        daily = next(r.path for r in log if r.table_name == BASE_DAILY and r.tag == newest.tag)
        folded: dict[str, set[str]] = {}
        for r in log:
            if r.table_name == FOLDED:
                folded.setdefault(r.tag.split()[0], set()).add(r.path)
        before = {r.tag.split()[0]: r.tag.split()[1].removeprefix("on:") for r in bases}
        held: set[str] = set()
        name = newest.tag.split()[0]
        while name in before:
            held |= folded.get(name, set())
            name = before[name]
        return _State(newest.path, daily, newest.tag.split()[0], tuple(p for p in changes if p not in held))

    def _versions(self, state: _State) -> DataFrame | None:
        parts = [self.spark.read.parquet(*paths) for paths in ([state.base] if state.base else [], state.open_changes) if paths]
        return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else None

    def has_open_changes(self) -> bool:
        """Whether any change set is not yet part of a snapshot."""
        return bool(self._state().open_changes)

    def current(self, with_sequence: bool = False) -> DataFrame:
        """One row per ``order_sk``: the last delivered version."""
        columns = STREAM_COLUMNS + ((SEQ,) if with_sequence else ())
        versions = self._versions(self._state())
        if versions is None:
            return self.spark.createDataFrame([], _typed_schema(self.spark)).select(*columns)
        return _latest_per_key(versions).select(*columns)

    def daily_totals(self) -> DataFrame:
        """Daily revenue, distinct orders and mean order value of the current table.

        The newest snapshot comes with its totals. Only orders that changed since are looked up
        in it, to replace their share.
        """
        state = self._state()
        sums = [self.spark.createDataFrame([], "order_date date, amount decimal(38,2), orders bigint, amounts bigint")]
        if state.base_daily:
            sums.append(self.spark.read.parquet(state.base_daily))
        if state.open_changes:
            changed = self.spark.read.parquet(*state.open_changes)
            if state.base:
                replaced = self.spark.read.parquet(state.base).join(changed.select("order_sk"), "order_sk", "left_semi")
                sums.append(_day_sums(replaced, -1))
                changed = changed.unionByName(replaced)
            sums.append(_day_sums(_latest_per_key(changed)))
        total = sums[0]
        for more in sums[1:]:
            total = total.unionByName(more)
        g = total.groupBy("order_date").agg(
            F.sum("amount").alias("amount"), F.sum("orders").alias("orders"), F.sum("amounts").alias("amounts")
        )
        return g.where(F.col("orders") > 0).select(
            "order_date",
            F.when(F.col("amounts") > 0, money("amount")).alias("total_revenue"),
            F.col("orders").cast("bigint").alias("total_orders"),
            rounded_mean("amount", "amounts").alias("avg_order_value"),
        )

    # -- writes -------------------------------------------------------------
    def apply_batch(self, batch: DataFrame, batch_id: int, run_ts: str | None = None, stream_id: str = "") -> bool:
        """Apply one micro-batch; returns False when it was already committed.

        Micro-batches are numbered from 0 for each checkpoint, so ``stream_id`` must tell the
        streams apart that write into this table.
        """
        tag = f"batch={stream_id}:{batch_id}"
        if self.store.has_tag(tag):
            return False
        params = RunParams(run_ts=run_ts) if run_ts else RunParams()
        typed = S.silver_sales_fact(B.bronze(batch, params), params, keep_extra_columns=True)
        self.store.commit([self.store.stage(CHANGES, _latest_per_key(typed))], tag=tag)
        return True

    def compact(self) -> bool:
        """Fold all change sets committed so far into one snapshot; False if there are none.

        No row of the table changes. Readers switch to the snapshot with its commit, which also
        names the change sets in it.
        """
        state = self._state()
        if not state.open_changes:
            return False
        rows = self.store.stage(BASE, _latest_per_key(self._versions(state)))
        daily = self.store.stage(BASE_DAILY, _day_sums(self.spark.read.parquet(rows.path)))
        names = [Snapshot(FOLDED, path) for path in state.open_changes]
        self.store.commit([rows, daily, *names], tag=f"compact:{uuid.uuid4().hex} on:{state.compaction}")
        return True


def _typed_schema(spark: SparkSession):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    params = RunParams()
    return S.silver_sales_fact(B.bronze(empty.drop(SEQ), params), params, keep_extra_columns=True).schema


def start_sales_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingestion stream from ``source_dir`` into the table under ``table_root``.

    ``checkpoint_location`` must be durable shared storage; it is what lets a
    restarted stream resume after the last committed micro-batch.
    """
    table = SalesStream(spark, table_root)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).strftime(TS_FORMAT)
        # Spark keeps this id in the checkpoint: the same after a restart, new with a new checkpoint.
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.apply_batch(batch, batch_id, run_ts=now, stream_id=stream_id or checkpoint_location)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def replay_changes(changes: DataFrame, table_root: str, batches: int = 3) -> SalesStream:
    """Load a stored change log through the stream, compacting the table while the stream commits.

    The log is written as order files in two parts. The stream takes each part in about ``batches``
    micro-batches, ends, and resumes from its checkpoint with the next. The last compaction leaves
    the whole table in one snapshot (``current`` reads it). The changes may come in any order.
    """
    spark = changes.sparkSession
    incoming, checkpoint = f"{table_root}/incoming", f"{table_root}/checkpoint"
    table = SalesStream(spark, table_root)
    part = F.pmod(F.xxhash64(SEQ), F.lit(2))
    for number in range(2):
        folder = f"{incoming}/part-{number}"
        write_table(changes.where(part == number).repartition(SEQ), folder)
        files = spark.read.parquet(folder).select("_metadata.file_path").distinct().count()
        query = start_sales_stream(spark, f"{incoming}/part-*", table_root, checkpoint, max_files_per_trigger=-(-files // batches) or None)
        while query.isActive and not table.has_open_changes():
            query.awaitTermination(1)
        table.compact()
        query.awaitTermination()
    table.compact()
    return table


def flagged_orders_view(current: DataFrame) -> DataFrame:
    """Orders whose current version has a high discount or high shipping."""
    flagged = F.coalesce(F.col("is_high_discount"), F.lit(False)) | F.coalesce(F.col("is_high_shipping"), F.lit(False))
    return current.where(flagged).select(
        "order_sk", "order_id", "order_date", "order_amount", "discount_applied", "shipping_cost", "payment_method"
    )
