"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
#: ``bytes.split()`` splits at the same characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor shares.

    A folder of this process is used only in local mode, and only where the session names none.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(folder or tempfile.mkdtemp())
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a compressed table in the shared folder and read it back: for wide or large results."""
    folder = new_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder, so that lost executors cost nothing that was done before."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id: a 64-bit hash of the text, NULL read as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def slices(batches: Iterable[pa.RecordBatch], column: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of ``column`` hold about ``most`` bytes in each."""
    for batch in batches:
        start = held = 0
        for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            held += size or 0
            if held >= most:
                yield batch.slice(start, row + 1 - start)
                start, held = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, NULL read as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
