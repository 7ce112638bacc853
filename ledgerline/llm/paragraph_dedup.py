"""Removing paragraphs that nearly repeat an earlier one, by MinHash and banding.

A paragraph is a line. Its strings of five words give a MinHash signature, whose bands are keys:
similar paragraphs agree in at least one band almost surely. All paragraphs that meet in a band are
compared by the exact Jaccard similarity of their strings, and those that are similar are linked.
Of each connected group the first paragraph of the corpus stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import as_bytes, cut_lineage, slices, stored, text_key
from .components import connected_components

_ROWS = 4
#: About so many paragraphs, or strings, of one band are compared at once; larger bands are split.
_PARAGRAPHS, _STRINGS = 1024, 1 << 20
#: So many different strings are counted at once.
_COLUMNS = 4096
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, recall: float = 0.999, rows: int = _ROWS) -> int:
    """The fewest bands of ``rows`` values in which a pair of this similarity meets with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(paragraphs: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``size`` words, and where those of each paragraph begin.

    A shorter paragraph is one string. None may be empty.
    """
    words = np.array([xxhash.xxh64_intdigest(w) for p in paragraphs for w in p], np.uint64)
    counts = np.array([len(p) for p in paragraphs])
    begins = np.cumsum(counts) - counts
    totals = np.maximum(counts - size + 1, 1)
    starts = np.cumsum(totals) - totals
    at = np.arange(totals.sum()) - np.repeat(starts - begins, totals)
    last = np.repeat(begins + counts, totals)
    mixed = np.zeros(len(at), np.uint64)
    for i in range(size):
        mixed = (mixed ^ np.where(at + i < last, words[np.minimum(at + i, len(words) - 1)], 0)) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return mixed, starts


def signatures(hashes: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """One key for each paragraph and band."""
    random, keys = np.random.default_rng(5), []
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for factor in random.integers(1, 1 << 63, _ROWS, np.uint64) | np.uint64(1):
            mixed = hashes * factor
            key = (key ^ np.minimum.reduceat(mixed ^ mixed >> np.uint64(32), starts)) * _FACTOR
            key ^= key >> np.uint64(31)
        keys.append(key.view(np.int64))
    return np.stack(keys, 1)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the number of the first one that it is connected to by links of this similarity."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        holds = np.zeros((len(sets), int(column[part][-1]) - start + 1), np.float32)
        holds[owner[part], column[part] - start] = 1
        shared += holds @ holds.T
    alike = shared >= similarity * (sizes[:, None] + sizes - shared.astype(np.float64)) - 1e-9
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = np.array([i]) if first[i] < 0 else np.array([], int)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(alike[reached].any(0) & (first < 0))
    return first


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Names and sets of each run of rows with equal ``key``, ``i`` and ``j``."""
    group, names, sets = None, [], []
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("key", "i", "j")], 1)
        held, strings = batch.column("name").to_numpy(), batch.column("strings")
        ends, values = strings.offsets.to_numpy(), strings.values.to_numpy()
        for row, mark in enumerate(map(tuple, marks.tolist())):
            if mark != group:
                if len(names) > 1:
                    yield np.array(names), sets
                group, names, sets = mark, [], []
            names.append(held[row])
            # A copy, so that a kept set does not keep its whole batch.
            sets.append(values[ends[row] : ends[row + 1]].copy())
    if len(names) > 1:
        yield np.array(names), sets


def _links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Link similar paragraphs that share a band: ``a`` and ``b``, as few links as connect them.

    ``members`` has ``key``, ``name`` and ``size``, the number of strings; ``sets`` has ``name`` and
    ``strings``. Bands with the same members are compared once. A large band is split into parts,
    and each two parts are compared in a group of their own.
    """
    marks = [F.bit_xor(F.xxhash64("name", F.lit(i))).alias(f"mark{i}") for i in (1, 2)]
    bands = members.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("strings"), *marks)
    bands = bands.groupBy("n", "strings", "mark1", "mark2").agg(F.min("key").alias("key"))
    parts = F.ceil(F.greatest(F.col("n") / _PARAGRAPHS, F.col("strings") / _STRINGS)).cast("int")
    placed = members.join(bands.select("key", parts.alias("parts")), "key")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("name"), "parts").cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    others = F.when(F.col("parts") == 1, others).otherwise(F.array_remove(others, F.col("part")))
    placed = placed.select("key", "name", "part", F.explode(others).alias("other"))
    placed = placed.select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "name")
    grouped = placed.join(sets, "name").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")

    def compared(batches):
        for names, found in _groups(batches):
            first = linked(found, similarity)
            later = first != np.arange(len(first))
            if later.any():
                yield pa.RecordBatch.from_arrays([pa.array(names[later]), pa.array(names[first[later]])], ["a", "b"])

    return grouped.select("key", "i", "j", "name", "strings").mapInArrow(compared, "a bigint, b bigint")


def near_copies(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, least_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find paragraphs that equal or nearly equal an earlier one.

    Paragraphs under ``least_words`` words are left alone; the others are compared in lower case
    (A-Z), words only. Earlier means by document id (NULL first), then by text for rows that share
    an id, then by place. Returns one row per input row: the id, ``n_removed`` and ``removed``, the
    numbers from 0 of the lines to remove, in order. Texts that are NULL or short have none, rows
    equal in id and text lose the same lines, an empty table gives no rows, and other columns are
    ignored.

    Equal paragraphs are one before any comparison. Different ones are compared with all others of
    their bands, so no link between paragraphs that share a band is lost. A band held by very many
    different paragraphs is compared part by part: memory stays bounded, but the time for it grows
    with the square of their number.
    """
    bands, key = bands_for(similarity), text_key(F.col(text_column).cast("string"))
    chosen = docs.select(F.col(id_column).alias("id"), key.alias("hash"), F.col(text_column).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def read(batches):
        seen: set[int] = set()
        for part in slices(batches, 2, most=4 << 20):
            rows, places, paragraphs = [], [], []
            for row, text in enumerate(as_bytes(part.column(2))):
                for place, line in enumerate(text.lower().split(b"\n")):
                    words = line.split()
                    if len(words) >= max(1, least_words):
                        rows.append(row)
                        places.append(place)
                        paragraphs.append(words)
            if not rows:
                continue
            names = [xxhash.xxh64_intdigest(b" ".join(p)) - (1 << 63) for p in paragraphs]
            # The strings of a paragraph that this task has seen are there already.
            new = [i for i, name in enumerate(names) if name not in seen and not seen.add(name)]
            sets = [None] * len(names)
            if new:
                hashes, starts = shingles([paragraphs[i] for i in new], shingle_words)
                # Within the paragraphs of a band, 32 bits tell strings apart.
                for i, x in zip(new, np.split((hashes >> np.uint64(32)).astype(np.uint32), starts[1:])):
                    sets[i] = np.unique(x).view(np.int32)
            if len(seen) > 1_000_000:
                seen.clear()
            ids = part.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(places, pa.int32()), pa.array(names, pa.int64()), pa.array(sets, pa.list_(pa.int32()))], ["id", "hash", "place", "name", "strings"])

    def signed(batches):
        for batch in batches:
            strings = batch.column(1)
            starts = strings.offsets.to_numpy()
            hashes = strings.values.to_numpy()[starts[0] : starts[-1]].view(np.uint32).astype(np.uint64) * _FACTOR
            keys = signatures(hashes, starts[:-1] - starts[0], bands)
            names, sizes = (np.repeat(x, bands) for x in (batch.column(0).to_numpy(), np.diff(starts)))
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(keys.ravel()), pa.array(sizes, pa.int32())], ["name", "key", "size"])

    found = stored(chosen.mapInArrow(read, f"id {kind}, hash bigint, place int, name bigint, strings array<int>"))
    distinct = found.where("strings IS NOT NULL").select("name", "strings")
    band = Window.partitionBy("key")
    keyed = distinct.mapInArrow(signed, "name bigint, key bigint, size int")
    met = keyed.withColumn("least", F.min("name").over(band)).withColumn("most", F.max("name").over(band)).where("least != most")
    members = cut_lineage(met.select("key", "name", "size").distinct())
    sets = distinct.join(members.select("name").distinct(), "name", "left_semi").dropDuplicates(["name"])
    roots = connected_components(_links(members, sets, similarity)).toDF("name", "root")

    place = F.struct("id", "hash", "place")
    grouped = found.select("id", "hash", "place", "name").join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    firsts = grouped.groupBy("root").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin < latest").drop("latest")
    later = grouped.join(firsts, "root").where(place > F.col("origin"))
    removed = later.groupBy("id", "hash").agg(F.sort_array(F.collect_set("place")).alias("removed"))
    same = F.col("d.id").eqNullSafe(F.col("a.id")) & (F.col("d.hash") == F.col("a.hash"))
    both = chosen.select("id", "hash").alias("d").join(removed.alias("a"), same, "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return both.select(F.col("d.id").alias(id_column), F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))
