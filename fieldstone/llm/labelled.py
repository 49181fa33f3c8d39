"""Bounded samples of labelled texts to fit classifiers on, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldstone.llm.shared import map_batches
from fieldstone.llm.texthash import text_bytes


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts (bytes and offsets) and 0/1 labels of at most ``limit`` labelled documents, picked by a hash of the id.

    ``usable`` says, on the labels' id column, which labels may be learnt from. Null ids and labels
    are passed over; of repeated labels for one id the largest counts.
    """
    picked = (labels.where(usable & F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("_id")).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("_id"), F.col(f"`{text_col}`").alias("_text")).dropna(subset=["_id"])
    # The picked labels are at most ``limit`` rows.
    rows = texts.join(F.broadcast(picked), "_id").select("_id", "_text", "_label").toArrow().sort_by([("_id", "ascending"), ("_text", "ascending")])
    data, offsets = text_bytes(rows["_text"])
    return data, offsets, rows["_label"].to_numpy().astype(np.int64)


def score_texts(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], id_col: str, text_col: str,
                carry: Sequence[str] = ()) -> DataFrame:
    """``id, score`` for every row of ``docs``; ``score`` gets the bytes and offsets of a batch of texts.

    The columns named in ``carry``, the text among them, come along in one more column, ``row``.
    """
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row = batch.column(1)
        scores = pa.array(score(*text_bytes(row.field(text_col))), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), scores, *([row] if carry else [])], ["id", "score", *(["row"] if carry else [])])

    # The text travels once, within the row.
    row = F.struct(*(F.col(f"`{c}`") for c in carry or [text_col])).alias("row")
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), row)
    return map_batches(docs, convert, StructType([*StructType.fromDDL("id long, score double"), *(docs.schema.fields[1:] if carry else [])]))


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
