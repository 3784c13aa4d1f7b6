"""Training-data jobs over the documents, benchmark and labels tables.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    contamination, exact_copies, fill_in_middle, language, language_model, line_runs, mixing,
    secret_scan, sequence_packing, similar_texts, site_quality, whitening,
)
from ledgerlake.sources.tables import read_table


def held_back(parts: int) -> Column:
    """Whether a document is in the part of the table that models are never fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, as spans of code points."""
    return secret_scan.span_report(secret_scan.secret_spans(
        read_table(spark, source_dir, "documents")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes of every document."""
    return mixing.Mix(read_table(spark, source_dir, "documents")).taken()


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact_copies.copy_groups(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chances that each document is of good quality and toxic, and whether to keep it.

    The source stands for a document's host and its language for the path.
    """
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labelled = site_quality.labelled_sample(documents, read_table(spark, source_dir, "labels"))
    rows = site_quality.label_documents(documents, {
        label: site_quality.learn(labelled, label) for label in ("quality", "toxic")})
    return rows.withColumn("keep", (F.coalesce("quality", F.lit(1.0)) >= 0.5)
                           & (F.coalesce("toxic", F.lit(0.0)) < 0.5))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    documents = read_table(spark, source_dir, "documents")
    held_out = held_back(4)
    model = language.learn(documents.where(~held_out))
    return language.identify(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is never learned from."""
    documents = read_table(spark, source_dir, "documents")
    held_out = held_back(7)
    training = documents.where(~held_out)
    counts = language_model.count_words(training)
    scored = language_model.score(documents, counts, language_model.learn(training, counts))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(counts.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, also edited."""
    return contamination.contaminated(read_table(spark, source_dir, "documents"),
                                      read_table(spark, source_dir, "benchmark"))


def without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without runs of lines that an earlier document has."""
    return line_runs.drop_repeated_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_texts.similar_groups(read_table(spark, source_dir, "documents"), 3, 90)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's first 16 independent components of unit variance."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return whitening.whiten(embeddings.where(whitening.is_whole(F.col("embedding"))).select(
        "vec_id", whitening.to_steps(F.col("embedding")).alias("vector")))


def middles_to_fill_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text read back."""
    rows = fill_in_middle.fill_in_middle(read_table(spark, source_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str,
                     tokenizers: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the training sequences.

    ``tokenizers`` is the folder of tokenizer files, by default that of TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = sequence_packing.pack_documents(read_table(spark, source_dir, "documents"),
                                             os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
