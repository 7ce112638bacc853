"""Removing long byte strings that occur more than once in the corpus.

Every string of ``length`` bytes that occurs twice is found without comparing all of them:

1. Of each such string, the part of ``_MARK`` bytes with the smallest hash is its mark. Equal
   strings have equal marks, and only about one place in 150 is a mark.
2. Around a mark, what can lie in one string with it is its surroundings. If these occur twice
   as a whole, all of it is repeated. That settles copied texts without looking at them again.
3. Where the same mark has different surroundings, one of each kind goes to a suffix array: the
   texts from the mark on, sorted, with the lengths of the common prefixes of neighbours. A scan
   with a stack gives the tree of common-prefix intervals. In each interval the texts in front of
   the marks tell how far the match goes to the left; where they differ, the repeat is maximal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import as_bytes, cut_lineage, slices, text_key

_MARK = 96
_FACTOR = 0x9E3779B97F4A7C15
_STEP = 1 << 20
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    powers = np.full(_STEP + (1 << 13), base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def find_marks(text: bytes, length: int) -> np.ndarray:
    """Places of the marks of all strings of ``length`` bytes in a text, in order."""
    found, width = [], length - _MARK + 1
    for at in range(0, len(text) - length + 1, _STEP):
        data = np.frombuffer(text, np.uint8)[at : at + _STEP + length - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _UP[: len(data)])])
        hashes = (sums[_MARK:] - sums[:-_MARK]) * _DOWN[: len(data) - _MARK + 1]
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(_FACTOR)
        # The place in the low bits makes the first of equal hashes the smallest.
        least, size = hashes >> np.uint64(22) << np.uint64(22) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < width:
            least = np.minimum(least[: size - width], least[width - size :])
        found.append(np.unique(least & np.uint64((1 << 22) - 1)).astype(np.int64) + at)
    return np.unique(np.concatenate(found)) if found else np.array([], np.int64)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals of a sorted list of texts with a common prefix: its length, the first text and the last.

    ``lengths`` has the common prefix of each text with the next. Inner intervals come first.
    """
    stack: list[tuple[int, int]] = []
    for place, length in enumerate([*lengths, -1]):
        first = place
        while stack and stack[-1][0] > length:
            inner, first = stack.pop()
            yield inner, first, place
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(before: Sequence[bytes], after: Sequence[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeats of at least ``length`` bytes around a mark: which text, bytes before and bytes after the mark's start.

    ``before`` holds the bytes in front of each mark backwards, ``after`` those from the mark on.
    In each interval of the suffix array, a text's longest match to the left is with a neighbour
    in the order of ``before``.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    rank = np.empty(len(before), np.int64)
    by_left = sorted(range(len(before)), key=before.__getitem__)
    rank[by_left] = np.arange(len(before))
    shared = np.array([_common(before[a], before[b]) for a, b in zip(by_left, by_left[1:])] or [0])
    lengths = [_common(after[a], after[b]) for a, b in zip(order, order[1:])]
    # Minima over 1, 2, 4 ... neighbours give the common part of any two texts in left order.
    levels = [shared]
    while len(levels[-1]) > 1 << len(levels) - 1:
        step = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    ranks, furthest = rank[order], np.full(len(before), -1)
    for right, first, last in prefix_intervals(lengths):
        inside = np.sort(ranks[first : last + 1])
        level = np.frexp(np.diff(inside))[1] - 1
        left = np.empty(len(level), np.int64)
        for k in np.unique(level):
            here = level == k
            left[here] = np.minimum(levels[k][inside[:-1][here]], levels[k][inside[1:][here] - (1 << k)])
        best = np.maximum(np.append(left, -1), np.insert(left, 0, -1))
        # Inner intervals reach further right; an outer one matters where it reaches further left.
        new = (best + right >= length) & (best > furthest[inside])
        furthest[inside[new]] = best[new]
        for place, reach in zip(inside[new].tolist(), best[new].tolist()):
            yield by_left[place], reach, right


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are read as UTF-8, matches lie within one text each, and strings are judged on the texts
    as given, so all copies go, not all but one. Returns one row per input row: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs), ``kept_sha256`` (of the
    remaining bytes) and ``spans`` (start and end of each run). A NULL text is empty. Rows equal
    in id and text count as copies of each other. Other columns are ignored.
    """
    if length < 2 * _MARK:
        raise ValueError(f"length must be {2 * _MARK} or more")
    key, reach = text_key(F.col(text_column).cast("string")), length - _MARK
    chosen = docs.select(F.col(id_column).alias("id"), key.alias("hash"), F.col(text_column).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def marked(batches):
        for part in slices(batches, 2):
            rows, marks, around, places = [], [], [], []
            for row, text in enumerate(as_bytes(part.column(2))):
                found = find_marks(text, length).tolist()
                rows += [row] * len(found)
                places += found
                marks += [xxhash.xxh64_intdigest(text[p : p + _MARK]) - (1 << 63) for p in found]
                around += [xxhash.xxh64_intdigest(text[max(0, p - reach) : p + length], min(p, reach)) - (1 << 63) for p in found]
            ids = part.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(marks, pa.int64()), pa.array(around, pa.int64()), pa.array(places, pa.int64())], ["id", "hash", "mark", "around", "place"])

    marks = cut_lineage(chosen.mapInArrow(marked, f"id {kind}, hash bigint, mark bigint, around bigint, place bigint"))
    kinds = marks.groupBy("mark", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "hash", "place")).alias("one"))
    mixed = kinds.groupBy("mark").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).where("n > 1")
    kinds = cut_lineage(kinds.join(mixed.select("mark", "kinds"), "mark"))
    settled = marks.join(kinds.where("n > 1").select("mark", "around"), ["mark", "around"], "left_semi")
    settled = settled.select("id", "hash", "place", F.lit(reach).alias("left"), F.lit(length).alias("right"))

    same_document = lambda a, b: F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.hash") == F.col(f"{b}.hash"))
    asked = kinds.where("kinds > 1").groupBy("one.id", "one.hash").agg(F.collect_list(F.struct("mark", "one.place")).alias("asked"))
    fetched = chosen.alias("d").join(asked.alias("a"), same_document("d", "a")).select("d.id", "d.hash", "asked", "text")

    def surroundings(batches):
        for part in slices(batches, 3):
            texts = as_bytes(part.column(3))
            found = [(row, x["mark"], x["place"], texts[row][max(0, x["place"] - reach) : x["place"]][::-1], texts[row][x["place"] : x["place"] + length]) for row, asked in enumerate(part.column(2).to_pylist()) for x in asked]
            ids = part.select([0, 1]).take(pa.array([f[0] for f in found], pa.int64()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([*ids.columns, *(pa.array([f[i + 1] for f in found], k) for i, k in enumerate(kinds))], ["id", "hash", "mark", "place", "before", "after"])

    result = ["id", "hash", "place", "left", "right"]

    def repeats(batches):
        id_type = pa.null()

        def rows():
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def packed(found):
            kinds = (id_type, pa.int64(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], result)

        found = []
        for _, group in groupby(rows(), key=itemgetter(2)):
            ids, hashes, _, places, before, after = zip(*group)
            found += [(ids[i], hashes[i], places[i], left, right) for i, left, right in maximal_repeats(before, after, length)]
            if len(found) > 20_000:
                yield packed(found)
                found = []
        if found:
            yield packed(found)

    # Rows arrive sorted by mark, so a task holds one mark's surroundings at a time.
    compared = fetched.mapInArrow(surroundings, f"id {kind}, hash bigint, mark bigint, place bigint, before binary, after binary")
    compared = compared.repartition("mark").sortWithinPartitions("mark")
    partial = compared.mapInArrow(repeats, f"id {kind}, hash bigint, place bigint, left int, right int")
    spans = settled.union(partial).groupBy("id", "hash").agg(F.collect_set(F.struct((F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end"))).alias("spans"))
    joined = chosen.alias("d").join(spans.alias("s"), same_document("d", "s"), "left").select("d.id", "text", "spans")

    def cut(batches):
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for part in slices(batches, 1):
            rows = []
            for text, spans in zip(as_bytes(part.column(1)), part.column(2).to_pylist()):
                merged: list[list[int]] = []
                for start, end in sorted((max(0, s["start"]), min(len(text), s["end"])) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                digest, at = hashlib.sha256(), 0
                for start, end in merged:
                    digest.update(text[at:start])
                    at = end
                digest.update(text[at:])
                rows.append((len(text), sum(b - a for a, b in merged), len(merged), digest.hexdigest(), [{"start": a, "end": b} for a, b in merged]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span))
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows), kinds)], names)

    return joined.mapInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<start:bigint,end:bigint>>").withColumnRenamed("id", id_column)
