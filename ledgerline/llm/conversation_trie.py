"""Shared beginnings of conversations as a prefix trie, found by digests of fixed-length blocks of turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import cut_lineage

_ROOT = b""
_STEP = pa.struct([("depth", pa.int64()), ("node", pa.binary()), ("size", pa.int64())])
_BLOCK = pa.schema([("conv_id", pa.int64()), ("parent", pa.binary()), ("path", pa.binary()), ("last", pa.bool_()), ("steps", pa.list_(_STEP))])
_BLOCK_TYPE = "conv_id bigint, parent binary, path binary, last boolean, steps array<struct<depth:bigint,node:binary,size:bigint>>"


def _blocks(block_turns: int):
    """Chain the digests of sorted turns, and return one row for every ``block_turns`` turns and for the rest."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parent, path, depth, steps, out = None, _ROOT, _ROOT, 0, [], []

        def row(last):
            return {"conv_id": current, "parent": parent, "path": path, "last": last, "steps": steps}

        for batch in batches:
            for conv, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
                if conv != current:
                    if current is not None:
                        out.append(row(True))
                    current, parent, path, depth, steps = conv, _ROOT, _ROOT, 0, []
                if digest is None:  # only says that the conversation exists
                    continue
                if len(steps) == block_turns:
                    out.append(row(False))
                    parent, steps = path, []
                path, depth = hashlib.blake2b(path + digest, digest_size=16).digest(), depth + 1
                steps.append({"depth": depth, "node": path, "size": size})
            if out:
                yield pa.RecordBatch.from_pylist(out, _BLOCK)
                out = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([row(True)], _BLOCK)

    return cut


_ENDED = pa.schema([("node", pa.binary()), ("n_ended", pa.int64()), ("first_ended", pa.int64()), ("ends_sha256", pa.string())])
_ENDED_TYPE = "node binary, n_ended bigint, first_ended bigint, ends_sha256 string"


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the sorted ids of each node as they stream by."""
    node = state = None
    count = first = 0
    for batch in batches:
        out = []
        for key, n, least, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "n", "least", "ids"))):
            if key != node:
                if node is not None:
                    out.append({"node": node, "n_ended": count, "first_ended": first, "ends_sha256": state.hexdigest()})
                node, count, first, state = key, 0, least, hashlib.sha256()
            state.update((("," if count else "") + ids).encode())
            count += n
        if out:
            yield pa.RecordBatch.from_pylist(out, _ENDED)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "n_ended": count, "first_ended": first, "ends_sha256": state.hexdigest()}], _ENDED)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> DataFrame:
    """Build the trie of all conversations: one node for every distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, NULL first, and those of
    equal number by their content. A NULL role or text is read as empty; rows without a conv_id are
    left out. ``conversations`` may name, by conv_id, conversations without turns. Repeated rows are
    turns of their own, other columns are ignored, and empty tables give no rows.

    Returns per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id`` (NULL for the
    root); ``n_convs``; ``n_children``; ``n_leaves`` and ``saved_bytes`` of its subtree, where a node saves
    its last text once per member but one; ``ends_sha256``, the hash of the comma-joined ids of the
    conversations that end in it.

    Conversations are first grouped by the digests of whole blocks of ``block_turns`` turns. Only where
    several blocks follow the same beginning are the turns inside compared. A node belongs to its
    smallest member, so each conversation owns a stretch of turns at its end (or none), and a
    subtree is the rest of the owner's stretch with all stretches that branch off it. Their sums are
    carried straight to each owner above, which takes no rounds, however deep the trie is.
    """
    content = F.concat(F.sha2(F.coalesce("role", F.lit("")), 256), F.coalesce("text", F.lit("")))
    slim = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("size"),
    )
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        slim = slim.unionByName(ids.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    ordered = slim.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    blocks = cut_lineage(ordered.drop("turn").mapInArrow(_blocks(block_turns), _BLOCK_TYPE))

    groups = blocks.where(F.size("steps") > 0).groupBy("path").agg(
        F.first("parent").alias("parent"), F.first("steps").alias("steps"), F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")
    )
    # A block without siblings has the same members from its first turn to its last.
    alone = groups.groupBy("parent").agg(F.count("*").alias("siblings"), F.first(F.struct("path", "steps", "n_convs", "owner")).alias("only"))
    alone = alone.where("siblings = 1").select("only.*")
    diverging = groups.join(alone.select("path"), "path", "left_anti").select(F.inline("steps"), "n_convs", "owner")
    nodes = alone.select(F.inline("steps"), "n_convs", "owner").unionByName(
        diverging.groupBy("depth", "node", "size").agg(F.sum("n_convs").alias("n_convs"), F.min("owner").alias("owner"))
    )

    # The ids that end in a node are joined in short ranges before one task hashes them in order.
    endings = blocks.where("last").groupBy(F.col("path").alias("node"), F.shiftright("conv_id", 16).alias("range")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    endings = endings.withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
    ended = cut_lineage(endings.repartition("node").sortWithinPartitions("node", "range").drop("range").mapInArrow(_hash_ids, _ENDED_TYPE))

    # One conversation stands for all with the same turns: the first of those that end together.
    walks = blocks.join(ended.select(F.col("first_ended").alias("conv_id")), "conv_id", "left_semi").select("conv_id", F.inline("steps"))
    known = nodes.drop("depth", "size").join(ended.drop("first_ended"), "node", "left")
    walk = Window.partitionBy("conv_id")
    mine, saved = F.col("owner") == F.col("conv_id"), (F.col("n_convs") - 1) * F.col("size")
    leaf = F.coalesce(F.col("n_ended") == F.col("n_convs"), F.lit(False)).cast("bigint")
    steps = walks.join(known, "node").select(
        "*",
        mine.alias("mine"),
        F.lag("owner").over(walk.orderBy("depth")).alias("above"),
        F.lead("owner").over(walk.orderBy("depth")).alias("below"),
        F.sum(F.when(mine, saved)).over(walk).alias("all_saved"),
        F.sum(F.when(mine, leaf)).over(walk).alias("all_leaves"),
    )
    parts = steps.where("mine OR below != owner").select(
        "owner",
        "depth",
        F.when(F.col("mine"), F.col("above")).alias("above"),
        F.when(F.col("mine"), F.col("n_convs")).alias("n_convs"),
        F.when(F.col("mine"), F.col("ends_sha256")).alias("ends_sha256"),
        F.coalesce(F.col("below") == F.col("conv_id"), F.lit(False)).cast("bigint").alias("children"),
        F.when(F.col("mine"), leaf).otherwise(F.col("all_leaves")).alias("leaves"),
        F.when(F.col("mine"), saved).otherwise(F.col("all_saved")).alias("saved"),
    )
    sums = parts.groupBy("owner", "depth").agg(
        *[F.max(c).alias(c) for c in ("above", "n_convs", "ends_sha256")], *[F.sum(c).alias(c) for c in ("children", "leaves", "saved")]
    )
    subtree = Window.partitionBy("owner").orderBy(F.desc("depth"))
    below_root = sums.select("*", F.sum("leaves").over(subtree).alias("n_leaves"), F.sum("saved").over(subtree).alias("saved_bytes"))

    # The root holds every conversation and is one row.
    members = blocks.where("last").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")).where("n_convs > 0")
    top = below_root.where("depth = 1").agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")
    )
    root = members.crossJoin(F.broadcast(top)).join(ended.where(F.length("node") == 0).select("ends_sha256"), how="left", on=F.lit(True))
    root = root.select(
        "owner", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"), "n_convs", "children",
        F.greatest(F.coalesce("n_leaves", F.lit(0)), F.lit(1)).alias("n_leaves"), F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes"), "ends_sha256",
    )
    rest = below_root.crossJoin(F.broadcast(members.select(F.col("owner").alias("everyone")))).withColumn("parent_conv_id", F.coalesce("above", "everyone"))
    return root.unionByName(rest.select(*root.columns)).select(
        F.col("owner").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        F.col("children").alias("n_children"),
        F.col("n_leaves").cast("bigint"),
        F.col("saved_bytes").cast("bigint"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
