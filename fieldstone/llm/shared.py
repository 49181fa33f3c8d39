"""Intermediate tables and Python batches shared by the corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import fieldstone
from fieldstone.session import checkpoint_dir, ship_package


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the stored rows.

    Later steps read the files instead of recomputing the rows, also after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_row_ids(docs: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``name`` that tells all rows apart and orders them by id, rows without an id last.

    Where every row has an id of its own, that is the id.
    """
    own = F.col(f"`{id_col}`").cast("long")
    if not docs.groupBy(own.alias("id")).count().where("id is null or count > 1").limit(1).count():
        return docs.withColumn(name, own)
    ordered = docs.sort(own.asc_nulls_last(), F.xxhash64(F.col(f"`{text_col}`")))
    return saved(ordered.withColumn(name, F.monotonically_increasing_id()), "row-ids")


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks, and what one task needed at its height would count beside the next
    one's needs. The C library keeps it unless asked; where it can't be asked, nothing happens.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``convert`` to every Arrow batch of ``df`` in the executors' Python workers."""
    ship_package(df.sparkSession, fieldstone)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from convert(batch)
        release_memory()

    return df.mapInArrow(run, schema)


def write_files(files: DataFrame, path: str) -> None:
    """Write each row's one binary column to a file of its own in the new folder ``path``.

    Spark's text format does it, so the files reach any file system that the cluster does. It ends
    each file with a line feed, which the file's format must allow for.
    """
    files.select(F.col(files.columns[0]).cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``content``: the bytes of each file that :func:`write_files` wrote to ``path``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return found.where("length > 0").select("content")
