"""Exact duplicates by an extendible-hash index of normalised texts.

Two texts are equal when they are after each run of white space becomes one space.

1. A directory over the leading bits of the texts' hash keys starts with one bucket and doubles until no
   bucket holds more than ``capacity`` keys. A bucket that is not overfull keeps its shorter prefix.
2. The directory tells every document its bucket. Within a bucket, documents with one key are compared
   as whole texts, and different texts of one key form a chain. Copies are merged where they are read,
   so a text with any number of copies reaches its bucket as few rows.
3. The buckets are written to shared files by ranges of keys.
4. Every document finds its entry by bucket, key and then digest along the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.llm.shared import saved
from fieldstone.sources.tables import read_table

BUCKET_ENTRIES = 100_000
MAX_DEPTH = 20


def _normalised(text: Column) -> Column:
    """The text with one space for each run of white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _prefix(key: Column, depth: int | Column) -> Column:
    """The leading ``depth`` bits of a 64-bit key."""
    return F.lit(0).cast("long") if isinstance(depth, int) and not depth else F.call_function(
        "shiftrightunsigned", key, (F.lit(64) - depth).cast("int"))


def _directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """``slot, bucket`` for at most 2**MAX_DEPTH slots in use, and how many leading bits of a key name a slot.

    A bucket is named by its own prefix length and prefix. Its level is the first at which it isn't overfull.
    The directory doubles only as far as needed, so it has few slots for each full bucket and can be broadcast.
    """
    finest = saved(keys.distinct().groupBy(_prefix(F.col("key"), MAX_DEPTH).alias("slot")).agg(F.count("*").alias("n")), "slots")
    shorter = lambda slot, level, depth: F.call_function("shiftrightunsigned", slot, (F.lit(depth) - level).cast("int"))
    at = lambda depth: finest.groupBy(shorter(F.col("slot"), F.lit(depth), MAX_DEPTH).alias("slot")).agg(F.sum("n").alias("n"))
    # With fewer slots than this, some bucket must be overfull.
    total = finest.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    depth = min(MAX_DEPTH, max(0, -(-total // capacity) - 1).bit_length())
    while depth < MAX_DEPTH and not at(depth).where(F.col("n") > capacity).isEmpty():
        depth += 1
    levels = at(depth).select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    levels = levels.withColumn("prefix", shorter(F.col("slot"), F.col("level"), depth))
    buckets = (levels.groupBy("level", "prefix").agg(F.sum("n").alias("held"))
               .where((F.col("held") <= capacity) | (F.col("level") == MAX_DEPTH)))
    placed = levels.join(buckets, ["level", "prefix"]).groupBy("slot").agg(F.min(F.struct("level", "prefix")).alias("bucket"))
    return saved(placed, "directory"), depth


def _in_buckets(keyed: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    # The directory has 2**MAX_DEPTH rows at most.
    return keyed.withColumn("slot", _prefix(F.col("key"), depth)).join(F.broadcast(directory), "slot").drop("slot")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Null texts are empty, and all empty texts are equal. The row with the smallest id of a group is
    kept. Repeated rows of one id share their flag and all count in ``group_size``. A null id is never
    the smallest; in a group without any id, all rows are kept. An empty table gives an empty result;
    other columns are not read.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), _normalised(F.col(f"`{text_col}`")).alias("text"))
    docs = docs.select("id", "text", F.xxhash64("text").alias("key"))
    directory, depth = _directory(docs.select("key"), capacity)
    entries = (_in_buckets(docs, directory, depth).groupBy("bucket", "key", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    index = saved(entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "text_sha256"), "text-index")
    keyed = _in_buckets(docs.select("id", "key", F.sha2("text", 256).alias("text_sha256")), directory, depth)
    return (keyed.join(index, ["bucket", "key", "text_sha256"])
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, with all columns, for each group of equal texts in ``docs``.

    It is one with the group's smallest id; a row without an id stays only where no equal text has one.
    """
    own, text = F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    first = F.min_by(row, F.struct(own.isNull(), own, F.xxhash64(text)))
    return docs.groupBy(F.sha2(_normalised(text), 256).alias("_text")).agg(first.alias("row")).select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of equal texts in ``documents``."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
