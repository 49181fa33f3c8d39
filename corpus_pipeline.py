"""Preparing a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it left, and writes its result as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldstone.llm.exact import drop_exact_duplicates
from fieldstone.llm.minhash import drop_near_duplicates
from fieldstone.llm.packing import pack_documents
from fieldstone.llm.repeats import drop_repeats
from fieldstone.llm.shared import free_name, saved, with_row_ids
from fieldstone.llm.tokens import tokenizer_path
from fieldstone.llm.toxicity import drop_toxic
from fieldstone.sources.tables import read_table


def by_row(docs: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Apply a stage that compares texts by row numbers: rows with one doc_id can hold different texts."""
    row = free_name(docs, "row")
    return stage(with_row_ids(docs, row), row).drop(row)


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` does not take for toxic."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    return by_row(docs, drop_near_duplicates)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that an earlier place holds."""
    return by_row(docs, drop_repeats)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids and their places in sequences of 2048."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [("toxicity", toxicity), ("exact dedup", exact_copies), ("near dedup", near_copies),
          ("repeated passages", repeated_text), ("packing", sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
