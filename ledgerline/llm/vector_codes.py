"""Short codes for vectors: each part is replaced by its nearest entry of a learned codebook (product quantisation)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Vectors of one batch that are compared with a codebook at a time.
_ROWS = 1024
#: Bounds are stored as whole quarters of a unit, rounded to the safe side.
_FINE = 4
#: Larger components could overflow the 64-bit sums of squares.
_LARGEST = 1 << 26

_STATE = "vec_id bigint, label string, parts array<bigint>, codes array<smallint>, near array<smallint>, bounds array<int>, errors array<bigint>, needed smallint"
_STATE_ARROW = pa.schema([
    ("vec_id", pa.int64()), ("label", pa.string()), ("parts", pa.list_(pa.int64())), ("codes", pa.list_(pa.int16())),
    ("near", pa.list_(pa.int16())), ("bounds", pa.list_(pa.int32())), ("errors", pa.list_(pa.int64())), ("needed", pa.int16()),
])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    values = np.ascontiguousarray(values.reshape(len(values), -1))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def squared_distances(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer parts (n, m, w) to the entries (m, k, w) of their codebooks: (n, m, k)."""
    total = np.zeros((len(parts), *book.shape[:2]), np.int64)
    for place in range(book.shape[2]):
        total += (parts[:, :, None, place] - book[None, :, :, place]) ** 2
    return total


def _ranked(distances: np.ndarray, kept: int):
    """The nearest entry (ties to the lower index), the ``kept`` next ones in order, and lower bounds.

    The bounds hold for these in order; the last one holds for all other entries.
    """
    order = np.argsort(distances, axis=2, kind="stable")
    ranked = np.take_along_axis(distances, order, 2)
    far = np.floor(np.sqrt(ranked[:, :, 1 : kept + 2].astype(float)) * _FINE - 0.01).clip(0)
    missing = kept + 1 - far.shape[2]  # no further entries: nothing can come nearer
    far = np.pad(far, ((0, 0), (0, 0), (0, missing)), constant_values=2**30)
    near = np.pad(order[:, :, 1 : kept + 1], ((0, 0), (0, 0), (0, max(kept + 1 - order.shape[2], 0))), constant_values=-1)
    return order[:, :, 0], near, far, ranked[:, :, 0]


def _first_assignment(book: np.ndarray, kept: int):
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                parts = _matrix(batch.column("parts"), batch.num_rows)
                codes, near, far, errors = _ranked(squared_distances(parts.reshape(len(parts), len(book), -1), book), kept)
                yield _state(batch, codes, near, far, errors, np.zeros(len(parts)))

    return assign


def _state(batch, codes, near, far, errors, needed) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("vec_id"), batch.column("label"), batch.column("parts"), _lists(codes, pa.int16()), _lists(near, pa.int16()),
         _lists(far.astype(np.int32), pa.int32()), _lists(errors, pa.int64()), pa.array(needed.astype(np.int16))],
        schema=_STATE_ARROW,
    )


def _next_assignment(book: np.ndarray, before: np.ndarray, kept: int):
    """Assign again after the entries moved from ``before`` to ``book``.

    A part keeps its entry where every other one is surely farther off: its bound, less the way that
    entry moved, exceeds the part's exact distance to its own entry. Otherwise the exact integer
    distances decide, between the entries stored as near if the outer bound allows it, else all.
    """
    moved = np.ceil(np.sqrt(((book - before) ** 2).sum(2).astype(float)) * _FINE + 0.01)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(len(book))
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                n, m = batch.num_rows, len(book)
                parts = _matrix(batch.column("parts"), n).reshape(n, m, -1)
                codes = _matrix(batch.column("codes"), n).astype(np.int64)
                near = _matrix(batch.column("near"), n).reshape(n, m, -1).astype(np.int64)
                far = _matrix(batch.column("bounds"), n).reshape(n, m, -1).astype(float)
                errors = ((parts - book[places, codes]) ** 2).sum(2)
                reach = np.ceil(np.sqrt(errors.astype(float)) * _FINE + 0.01)
                width = near.shape[2]
                far[:, :, :width] -= np.where(near < 0, 0, moved[places[None, :, None], near])
                far[:, :, width] -= moved.max(1)
                # How many of the stored entries may have come near enough; one more means any entry.
                open_at = far <= reach[:, :, None]
                needed = np.where(open_at.any(2), width + 1 - np.argmax(open_at[:, :, ::-1], 2), 0)
                near, far = near[:, :, :kept], np.concatenate([far[:, :, :kept], far[:, :, kept:].min(2, keepdims=True)], 2)

                some = (needed > 0) & (needed <= kept)
                if some.any():
                    row, place = np.nonzero(some)
                    choice = np.concatenate([codes[row, place][:, None], near[row, place]], 1)
                    exact = ((parts[row, place][:, None] - book[place[:, None], choice]) ** 2).sum(2)
                    exact[choice < 0] = np.iinfo(np.int64).max
                    order = np.lexsort((choice, exact), axis=1)
                    choice, exact = np.take_along_axis(choice, order, 1), np.take_along_axis(exact, order, 1)
                    codes[row, place], near[row, place], errors[row, place] = choice[:, 0], choice[:, 1:], exact[:, 0]
                    bounds = np.floor(np.sqrt(exact[:, 1:].astype(float)) * _FINE - 0.01).clip(0, 2**30)
                    far[row, place, :kept] = bounds
                every = needed > kept
                if every.any():
                    row, place = np.nonzero(every)
                    exact = ((parts[row, place][:, None] - book[place]) ** 2).sum(2)
                    found = _ranked(exact[:, None], kept)
                    codes[row, place], near[row, place], far[row, place], errors[row, place] = (x[:, 0] for x in found)
                yield _state(batch, codes, near, far.clip(-(2**30), 2**30), errors, needed.max(1))

    return assign


_SUMS = pa.schema([("place", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])


def _sum_parts(places: int, entries: int):
    """Sum the parts assigned to each entry: one row per entry and task, whatever the number of vectors."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((places, entries), np.int64), None
        for batch in batches:
            if batch.num_rows:
                parts = _matrix(batch.column("parts"), batch.num_rows).reshape(batch.num_rows, places, -1)
                codes = _matrix(batch.column("codes"), batch.num_rows)
                total = np.zeros((places, entries, parts.shape[2]), np.int64) if total is None else total
                for place in range(places):
                    np.add.at(count[place], codes[:, place], 1)
                    np.add.at(total[place], codes[:, place], parts[:, place])
        if total is not None:
            place, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[place, entry]), _lists(total[place, entry], pa.int64())], schema=_SUMS
            )

    return add


def _moved_entries(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """Replace every entry by the floor of the mean of its parts; entries without parts stay."""
    places, entries, width = book.shape
    sums = state.select("parts", "codes").mapInArrow(_sum_parts(places, entries), "place int, entry int, n bigint, total array<bigint>")
    totals = sums.groupBy("place", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)])
    book = book.copy()
    for row in totals.collect():  # as many rows as the codebooks have entries
        book[row.place, row.entry] = [row[f"t{i}"] // row.n for i in range(width)]
    return book


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, near: int | None = None) -> tuple[DataFrame, list[list[list[int]]]]:
    """Learn a codebook for each of ``parts`` equal stretches of the vectors, and code all vectors.

    ``vectors`` has vec_id, vector (numbers) and label. A vector that is NULL or empty, or holds a NULL,
    NaN or infinite component, is left out; the others must have one length, a multiple of ``parts``. Components
    become ``floor(scale * x)``. The codebooks start as the vectors with the smallest ids (of equal ids,
    those with the smallest components) and are improved ``rounds`` times. With fewer vectors than
    ``entries`` they are smaller, and an empty table gives no rows and no codebooks. Repeated rows are
    coded each. Other columns are ignored.

    Returns a table of vec_id, label (as text), ``codes`` (one entry index per part) and ``error`` (squared distance
    summed over the parts), and the codebooks by part and entry.

    All arithmetic that decides is exact. Each part keeps its ``near`` closest entries (by default an
    eighth) with lower bounds on their distances, and one bound for all others. When entries move, bounds
    shrink by the way moved, and only parts for which they no longer settle the matter are compared again.
    The number of entries kept follows what 99 % of the vectors needed in the round before.
    """
    spark = vectors.sparkSession
    usable = "vector IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    floors = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    whole = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>")).where(usable)
    whole = whole.select("vec_id", "label", floors.alias("parts"))
    start = [r.parts for r in whole.orderBy("vec_id", "parts").limit(entries).collect()]
    if not start:
        return spark.createDataFrame([], "vec_id bigint, label string, codes array<smallint>, error bigint"), []
    length = len(start[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    fits = (F.size("parts") == length) & F.forall("parts", lambda x: F.abs(x) < _LARGEST)
    checked = F.when(fits, F.col("parts")).otherwise(F.raise_error(F.lit(f"a vector has not {length} components, or too large ones")))
    whole = whole.withColumn("parts", checked)

    book = np.array(start, np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    kept = max(1, entries // 8) if near is None else near
    state = stored(whole.mapInArrow(_first_assignment(book, kept), _STATE))
    for number in range(1, rounds + 1):
        before, book = book, _moved_entries(state, book)
        state = stored(state.mapInArrow(_next_assignment(book, before, kept), _STATE))
        if number < rounds:
            needed = state.agg(F.percentile_approx("needed", 0.99)).first()[0]
            kept = min(kept, max(1, needed))
    error = F.aggregate("errors", F.lit(0).cast("bigint"), lambda total, x: total + x)
    return state.select("vec_id", "label", "codes", error.alias("error")), book.tolist()


def codebook_digest(books: list[list[list[int]]]) -> str:
    """SHA-256 of all components as decimal text, comma-joined by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors with the same label; NULL is a label, too."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label")
