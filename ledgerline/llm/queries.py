"""The text operators applied, with production parameters, to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, html_extraction, language_id, line_dedup, paragraph_dedup, piece_tokenizer, quality_rules, repeated_strings, simhash, suffix_tree_lm, vector_codes, warc
from .common import held_out, new_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs proven on the labelled ones."""
    return quality_rules.apply_quality_rules(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), folds=3, fold=1))
    model = language_id.train(docs.where(~F.col("held_out")))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id"), folds=3, fold=1).alias("held_out"), "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    return html_extraction.extract_text(_table(spark, base_dir, "pages"))


def tokenizer(folder: str | None = None) -> piece_tokenizer.PieceTokenizer:
    """The 32,000-piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return piece_tokenizer.PieceTokenizer.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as pieces of the vocabulary, and decoded again."""
    return piece_tokenizer.encode_documents(_table(spark, base_dir, "documents"), tokenizer())


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable every document is to a model learned from nine tenths of them."""
    outside = held_out(F.col("doc_id"), folds=10, fold=0)
    scores = suffix_tree_lm.score_documents(_table(spark, base_dir, "documents"), learn_from=~outside)
    return scores.select("doc_id", outside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier place in the corpus already holds."""
    return line_dedup.remove_repeated_lines(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return decontamination.find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice in the corpus."""
    return repeated_strings.remove_repeated_strings(_table(spark, base_dir, "documents"), length=400)


def near_copied_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraphs of every document that equal or nearly equal an earlier one."""
    return paragraph_dedup.near_copies(_table(spark, base_dir, "documents"))


def vector_code_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as 16 codebook indexes, with the errors that this makes."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    coded, books = vector_codes.compress(vectors, parts=16, entries=64, rounds=2, scale=256)
    code = F.lower(F.array_join(F.transform("codes", lambda x: F.lpad(F.hex(x.cast("bigint")), 2, "0")), ""))
    return vector_codes.label_errors(coded).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What web archives of all pages hold, after every record was given a gzip member of its own."""
    pages = _table(spark, base_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    folder = new_folder(spark, "archives")
    archives = warc.normalise_archives(warc.write_archives(pages, f"{folder}/whole"), f"{folder}/records")
    return warc.read_archives(archives).select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
