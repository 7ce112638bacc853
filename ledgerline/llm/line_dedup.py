"""Removing runs of lines that occur earlier in the corpus.

A run counts if it holds at least a given number of words. Comparing all runs would be too much,
so fingerprints are selected by winnowing: of every shortest run that is long enough, the line
with the smallest hash. Equal runs select the same line, so whatever repeats shares a
fingerprint, and only lines with repeated fingerprints are looked at further. Around those, the
match is extended in both directions by all shortest runs that selected the line. Each of them is
kept where it occurs first and removed everywhere else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import as_bytes, cut_lineage, slices, text_key

_SEED = 42
_FACTOR = 0x9E3779B97F4A7C15


def shortest_runs(n_words: np.ndarray, least_words: int) -> np.ndarray:
    """First and last line of every run with ``least_words`` words that is none without its first or its last line.

    A longer run is covered by those inside it: each of its lines begins one, or else the run
    that ends with the longer one covers it.
    """
    upto = np.concatenate([[0], np.cumsum(n_words)])
    first = np.arange(len(n_words))
    last = np.searchsorted(upto, upto[:-1] + least_words)
    forward = np.stack([first, last - 1], 1)[last < len(upto)]
    start = np.searchsorted(upto, upto[1:] - least_words, side="right") - 1
    backward = np.stack([start, first], 1)[upto[1:] >= least_words]
    return np.unique(np.concatenate([forward, backward]), axis=0)


def select_runs(lines: list[bytes], least_words: int) -> list[tuple[int, int, int, int]]:
    """For each shortest run: the smallest line hash in it, its own hash, its first and its last line."""
    n_words = np.array([len(x.split()) for x in lines])
    if n_words.sum() < least_words:
        return []
    hashes = [xxhash.xxh64_intdigest(x, _SEED) for x in lines]
    found = []
    for first, last in shortest_runs(n_words, least_words).tolist():
        own = hashes[first : last + 1]
        whole = own[0] if len(own) == 1 else xxhash.xxh64_intdigest(b"".join(h.to_bytes(8, "big") for h in own), _SEED)
        found.append((min(own) - (1 << 63), whole - (1 << 63), first, last))
    return found


def remove_repeated_lines(docs: DataFrame, least_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every run of whole lines, ``least_words`` words or more, that an earlier place holds.

    Places are ordered by document id (NULL first), then by text for rows that share an id, then
    by line. Lines end at line feeds; two are equal if their bytes are. What remains of a text is
    joined by line feeds again. A line of ``least_words`` words is a run of its own, so it goes whatever
    stands around it; a shorter one goes only together with its neighbours.

    Returns all columns of ``docs`` with the text changed, ``n_removed_lines`` and
    ``n_removed_words``. Short lines and texts without repeats stay as they are, and a NULL text
    stays NULL. Rows equal in id and text are one document and lose the same lines.
    """
    key = text_key(F.col(text_column).cast("string"))
    chosen = docs.select(F.col(id_column).alias("id"), key.alias("hash"), F.col(text_column).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def selected(batches):
        for part in slices(batches, 2):
            rows, columns = [], ([], [], [], [])
            for row, text in enumerate(as_bytes(part.column(2))):
                found = select_runs(text.split(b"\n"), least_words)
                rows += [row] * len(found)
                for column, values in zip(columns, zip(*found)):
                    column.extend(values)
            ids = part.select([0, 1]).take(pa.array(rows, pa.int64()))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([*ids.columns, *map(pa.array, columns, kinds)], ["id", "hash", "mark", "run", "first", "last"])

    runs = cut_lineage(chosen.mapInArrow(selected, f"id {kind}, hash bigint, mark bigint, run bigint, first int, last int"))
    # A run that selects a line is repeated only if the line is selected elsewhere, too.
    place = F.struct("id", "hash", "first")
    marks = runs.groupBy("mark").agg(F.min("run").alias("a"), F.max("run").alias("b"), F.min(place).alias("c"), F.max(place).alias("d"))
    marks = marks.where("a != b OR c != d").select("mark")
    near = runs.join(marks, "mark", "left_semi")
    earliest = near.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin < latest").drop("latest")
    later = near.join(earliest, "run").where(place > F.col("origin"))
    cut = later.groupBy("id", "hash").agg(F.collect_set(F.struct("first", "last")).alias("cut"))

    # The documents' own columns travel in one struct, so that no name can clash.
    whole = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), key.alias("hash")).alias("l")
    both = whole.join(cut.alias("r"), F.col("l.id").eqNullSafe(F.col("r.id")) & (F.col("l.hash") == F.col("r.hash")), "left")

    @F.pandas_udf("text string, n_removed_lines int, n_removed_words int")
    def without(texts, cuts):
        import pandas as pd

        found = []
        for text, runs in zip(texts, cuts):
            lines = text.split("\n")
            gone = np.zeros(len(lines) + 1, np.int64)
            for run in runs:
                gone[run["first"]] += 1
                gone[run["last"] + 1] -= 1
            gone = np.cumsum(gone) > 0
            removed = [x for x, y in zip(lines, gone) if y]
            found.append(("\n".join(x for x, y in zip(lines, gone) if not y), len(removed), sum(len(x.encode().split()) for x in removed)))
        return pd.DataFrame(found, columns=["text", "n_removed_lines", "n_removed_words"])

    text = F.col(f"row.`{text_column}`")
    untouched = both.where("r.cut IS NULL").select("row", F.struct(text.cast("string").alias("text"), F.lit(0).alias("n_removed_lines"), F.lit(0).alias("n_removed_words")).alias("new"))
    changed = both.where("r.cut IS NOT NULL").select("row", without(text, "r.cut").alias("new"))
    columns = [F.col("new.text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_removed_lines", "n_removed_words")]
    return untouched.union(changed).select(*columns, "new.n_removed_lines", "new.n_removed_words")
