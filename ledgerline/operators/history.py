"""Every version of an order, from an unordered log of its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A change of any of these starts a new version.
VERSION_COLUMNS = (
    "product_id",
    "customer_id",
    "order_date",
    "order_amount",
    "order_quantity",
    "payment_method",
    "discount_applied",
    "shipping_cost",
)


def version_history(changes: DataFrame, key: str = "order_sk", sequence: str = "arrival_seq",
                    tracked: tuple[str, ...] = VERSION_COLUMNS, span: int = 1 << 16) -> DataFrame:
    """One row per version of each ``key``, with the sequence numbers between which it was valid.

    ``changes`` holds one row per change, in any order; ``sequence`` is unique and tells the order
    of arrival. A change starts a version if a ``tracked`` column differs from the change before
    it (NULL equals NULL), so repeated deliveries start none and a return to earlier values does.
    Adds ``version`` from 1, ``valid_from_seq``, ``valid_to_seq`` (NULL for the last version) and
    ``is_current``; other columns are those of the change that started the version.

    A key may have any number of changes. They are compared within spans of ``span`` sequence
    numbers, which bounds the rows that one task must order for one key. What crosses the borders
    is settled on one row per key and span.
    """
    in_span = Window.partitionBy(key, "_span").orderBy(sequence)
    state = F.struct(*tracked)
    compared = changes.withColumn("_span", F.floor(F.col(sequence) / span)).select(
        "*",
        state.alias("_state"),
        F.lag(state).over(in_span).alias("_before"),
        (F.row_number().over(in_span) == 1).alias("_first"),
    )
    # The first change of each span stays for now: the change before it is in another span.
    starts = compared.where(F.col("_first") | ~F.col("_state").eqNullSafe(F.col("_before"))).drop("_before")

    spans = starts.groupBy(key, "_span").agg(
        F.count("*").alias("_starts"),
        F.min_by("_state", sequence).alias("_opening"),
        F.max_by("_state", sequence).alias("_closing"),
        F.min(sequence).alias("_opened"),
        F.min(F.when(~F.col("_first"), F.col(sequence))).alias("_second"),
    )
    in_order = Window.partitionBy(key).orderBy("_span")
    continues = F.col("_opening").eqNullSafe(F.lag("_closing").over(in_order)) & F.lag("_span").over(in_order).isNotNull()
    spans = spans.withColumn("_continues", continues).select(
        key,
        "_span",
        "_continues",
        (F.col("_starts") - F.col("_continues").cast("int")).alias("_new"),
        F.when(F.col("_continues"), F.col("_second")).otherwise(F.col("_opened")).alias("_from"),
    )
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        key,
        "_span",
        "_continues",
        F.coalesce(F.sum("_new").over(earlier), F.lit(0)).alias("_versions_before"),
        F.last("_from", ignorenulls=True).over(later).alias("_next"),
    )
    versions = starts.join(spans, [key, "_span"]).where(~(F.col("_first") & F.col("_continues")))
    valid_to = F.coalesce(F.lead(sequence).over(in_span), F.col("_next"))
    return versions.select(
        *changes.columns,
        (F.col("_versions_before") + F.row_number().over(in_span)).cast("bigint").alias("version"),
        F.col(sequence).alias("valid_from_seq"),
        valid_to.alias("valid_to_seq"),
        valid_to.isNull().alias("is_current"),
    )
