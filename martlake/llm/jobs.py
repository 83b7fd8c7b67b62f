"""Named corpus queries: each applies one operator to a table of a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    bpe, chat_format, decontamination, line_dedup, near_duplicates, packing, pseudonyms, quality_rules,
    sharding, target_sampling, toxicity, warc,
)
from martlake.session import scratch_path
from martlake.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids, chosen by hash, is kept from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("standard").alias("kept"), "n_lines", "failure_bits")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many went."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, removed="n_removed_lines")


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str = "change-me") -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key, count="n_replaced")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on sets of two-word shingles."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(_table(spark, data_dir, "documents"), path, with_ids=False, with_digests=True)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each record."""
    folder = scratch_path(spark, "warc")
    files = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, files, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for training and describe each as read back from its tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chat_format.summarize(chat_format.format_turns(turns, path), path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark."""
    return target_sampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, data_dir, "documents"), path)
