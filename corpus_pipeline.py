"""From raw documents to training-ready pieces, in five stages.

Each stage is a function of the session, the documents and the folder of the tables. It returns
the documents it keeps, which are written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, line_dedup, piece_tokenizer, queries, simhash
from ledgerline.llm.common import shared_folder, text_key


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which tells texts apart that share an id or have none. Only rows equal in id and text share it.

    It is never NULL, and rows without an id come last in its order.
    """
    return docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_key(F.col("text")).alias("hash")))


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is ambiguous."""
    found = language_id.identify(keyed(docs), language_id.train(docs), id_column="row_key")
    rejected = found.where(F.col("ambiguous") | (F.col("lang_pred") == language_id.UNKNOWN)).select("row_key")
    return keyed(docs).join(rejected, "row_key", "left_anti").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop runs of lines that an earlier document holds, and documents that held nothing else."""
    left = line_dedup.remove_repeated_lines(docs)
    left = left.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, also if it is there several times."""
    found = simhash.near_duplicates(keyed(docs), shingle_words=3, max_bits=2, id_column="row_key")
    first = keyed(docs).join(found.select(F.col("component_id").alias("row_key")).distinct(), "row_key", "left_semi")
    return first.groupBy("row_key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    leaks = decontamination.find_contamination(keyed(docs), spark.read.parquet(f"{base_dir}/benchmark.parquet"), id_column="row_key")
    return keyed(docs).join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the remaining documents as pieces of the vocabulary."""
    return piece_tokenizer.encode_documents(docs, queries.tokenizer())


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
