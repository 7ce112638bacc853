"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two fingerprints of 64 bits are linked when they differ in at most two bits. Comparing all pairs
is out of the question, so each fingerprint gets a few keys such that linked ones share a key:

* It is cut into segments of 22, 21 and 21 bits. Two errors leave one segment clean, so that
  segment can be a key as it is.
* The next segment may hold the errors. Seen as a word of the binary Golay code (23, 12), it is
  decoded to every codeword within four bits. Words that differ in two bits have a word between
  them, which has a codeword within three bits, so both decode to that one.

A key held by two fingerprints gives one pair, which is compared. Keys held by more never give
all their pairs: their fingerprints meet at the values one bit away from them instead. All that
share such a value differ in two bits at most, so one link each to the smallest is enough.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import as_bytes, cut_lineage, slices
from .components import connected_components

MAX_BITS = 2
_SEED = 42
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GOLAY = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = 3, step: int = 1 << 16) -> int:
    """SimHash of a UTF-8 text: each bit that is set in over half of the shingles' XXH64 hashes.

    A-Z is lower-cased. A text with fewer words than a shingle is one shingle; without words the
    fingerprint is 0. Long texts are hashed ``step`` shingles at a time.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, total = [0, *ends], len(words) - n + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, total, step):
        to = min(at + step, total)
        hashes = [xxhash.xxh64_intdigest(line[a : b - 1], _SEED) for a, b in zip(starts[at:to], ends[at + n - 1 : to + n - 1])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


@cache
def _codewords() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each 23-bit word's single bits, and the errors of up to four bits by syndrome (-1: none)."""
    single = []
    for bit in range(23):
        rest = 1 << bit
        for top in range(22, 10, -1):
            if rest >> top & 1:
                rest ^= _GOLAY << (top - 11)
        single.append(rest)
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = error = 0
            for bit in bits:
                syndrome ^= single[bit]
                error |= 1 << bit
            errors[syndrome].append(error)
    most = max(map(len, errors))
    return np.array(single), np.array([x + [-1] * (most - len(x)) for x in errors])


def keys(prints: np.ndarray) -> list[np.ndarray]:
    """The keys of each fingerprint: a clean segment with a codeword near the next segment."""
    single, errors = _codewords()
    values = prints.astype(np.int64).view(np.uint64)
    parts = [(values >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in _SEGMENTS]
    found = []
    for i, clean in enumerate(parts):
        word = parts[(i + 1) % 3]
        syndrome = np.bitwise_xor.reduce([(word >> bit & 1) * s for bit, s in enumerate(single)])
        error = errors[syndrome]
        codeword = (word[:, None] ^ error) >> 11
        found.append(np.where(error < 0, -1, i << 34 | clean[:, None] << 12 | codeword))
    return [row[row >= 0] for row in np.hstack(found)]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links among the distinct values of the one ``bigint`` column of ``prints``.

    Returns ``a`` and ``b``. Any two values within ``max_bits`` (1 or 2) of each other are
    connected by links, directly or through others, and every link joins such values.
    """
    @F.pandas_udf("array<bigint>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series(keys(values.to_numpy()))

    prints = prints.toDF("fp")
    keyed = prints.select("fp", F.explode(keys_of("fp")).alias("key"))
    held = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
    held = cut_lineage(held.where("n > 1"))
    pairs = held.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    crowded = keyed.join(held.where("n > 2").select("key"), "key", "left_semi").select("fp").distinct()
    bits = F.array(*(F.lit(-1 << 63 if i == 63 else 1 << i).cast("long") for i in range(64)))
    near = crowded.select("fp", F.posexplode(bits).alias("place", "bit"))
    if max_bits == 2:
        flipped = near.select("fp", F.lit(0).alias("place"), F.col("fp").bitwiseXOR(F.col("bit")).alias("middle"))
        near = flipped.union(crowded.select("fp", F.lit(0), "fp"))
    else:
        near = near.select("fp", "place", F.col("fp").bitwiseOR(F.col("bit")).alias("middle"))
    least = near.groupBy("place", "middle").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Spark takes an exploded table for as small as it was before, and would broadcast it.
    stars = near.join(least.hint("merge"), ["place", "middle"]).select(F.col("fp").alias("a"), "b").where("a != b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint whole texts and group those linked by few differing bits.

    Returns one row per input row: the id, ``fingerprint`` as 16 lowercase hex digits and
    ``component_id``, the smallest id that can be reached over links. A NULL text has no words
    and the fingerprint zero, which is linked like any other. Rows that repeat an id keep their
    own fingerprints; a NULL id is never the smallest unless its whole group has none. Other
    columns are ignored, and an empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def hashed(batches):
        for part in slices(batches, 1):
            values = np.array([fingerprint(t, shingle_words) for t in as_bytes(part.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    kind = chosen.schema["id"].dataType.simpleString()
    prints = cut_lineage(chosen.mapInArrow(hashed, f"id {kind}, fp bigint"))
    groups = prints.groupBy("fp").agg(F.min("id").alias("first"))
    if max_bits:
        links = link_fingerprints(groups.select("fp"), max_bits)
        roots = connected_components(links).toDF("fp", "root")
        rooted = groups.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
        least = rooted.groupBy("root").agg(F.min("first").alias("component"))
        groups = rooted.join(least, "root").select("fp", F.col("component").alias("first"))
    named = prints.join(groups, "fp")
    return named.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))
