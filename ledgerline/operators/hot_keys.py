"""Joins on a key of which single values hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_key(rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: str, parts: int = 16) -> DataFrame:
    """Join ``rows`` with a ``lookup`` when single values of ``key`` hold a large share of the rows.

    Rows of one key go to up to ``parts`` tasks, told apart by a hash of ``spread_by``, and
    each lookup row is sent to all of them. The result is that of a plain join.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(copies, [key, "_part"], how).drop("_part")
