"""Records that belong together because they share values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.arith import money
from ledgerline.operators.gold import customer_tier
from ledgerline.operators.hot_keys import join_hot_key
from ledgerline.params import RunParams


def smallest_reachable(links: DataFrame, settle) -> DataFrame:
    """The smallest value that each linked value can reach: ``node`` and ``root``.

    ``links`` has two columns of one orderable type. In each round every value passes on the smallest
    neighbour it knows, and links are drawn anew from that one, so the length of a chain about halves and
    a value with very many links keeps one link to each. ``settle`` writes a table and reads it back,
    which ends the growth of the plan and lets a run survive lost executors.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = settle(links), None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        for upward in (True, False):
            # First the neighbours above a value move to its smallest neighbour, then those below it.
            around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if upward else links
            least = around.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
            moved = around.where("low > high") if upward else around
            moved = moved.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
            links = (moved if upward else moved.unionByName(least.toDF("high", "low"))).where("high != low").distinct()
        links = settle(links)
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def linked_customer_accounts(customers: DataFrame, enriched: DataFrame, params: RunParams, settle) -> DataFrame:
    """Every customer id with its group of ids that share email addresses, and the tier of their joint spend.

    All ids of an address are linked to the smallest of them, so an address with very many ids gives
    no more links than ids. An order counts once per group. For ``settle`` see ``smallest_reachable``.
    """
    ids = customers.select("customer_id").distinct()
    uses = customers.where("customer_email != ''").select("customer_id", "customer_email").distinct()
    shared = uses.groupBy("customer_email").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = uses.join(shared, "customer_email").select("customer_id", "first")
    roots = smallest_reachable(links, settle).select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"))
    groups = settle(ids.join(roots, "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id")))

    sales = join_hot_key(enriched.select("customer_id", "order_sk", "order_amount"), groups, "customer_id", "inner", spread_by="order_sk", parts=8)
    orders = sales.groupBy("group_id", "order_sk").agg(F.sum("order_amount").alias("amount"))
    spend = orders.groupBy("group_id").agg(F.count("*").alias("orders"), money(F.sum("amount")).alias("amount"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size")).join(spend, "group_id", "left")
    total = F.coalesce("amount", F.lit(0).cast("decimal(38,2)"))
    return groups.join(sizes, "group_id").select(
        "customer_id",
        "group_id",
        "group_size",
        F.coalesce("orders", F.lit(0)).alias("total_orders"),
        total.alias("total_purchase_amount"),
        customer_tier(total, params).alias("customer_tier"),
    )
