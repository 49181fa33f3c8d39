"""Packing of tokenized documents into sequences of fixed length, by best fit in rounds.

Each Arrow batch is tokenized and packed on its own first, longest pieces first, each into the
fullest sequence that still takes it. Sequences that are nearly full are final. The others count as
items themselves: they are dealt out anew over fewer tasks and packed again, round after round, until
one task held all that were left or another round joins hardly any. A piece stays whole in its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import fieldstone
from fieldstone.llm.shared import release_memory, saved
from fieldstone.llm.texthash import text_bytes
from fieldstone.llm.tokens import json_encoder, tokenizer_path
from fieldstone.session import ship_package
from fieldstone.sources.tables import read_table

ROUND_ITEMS = 500_000
PIECES = "id long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long, fill long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number and offset of every item, and each bin's fill. Longest first, ties in input order."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room for exactly r
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)


def _packed_batches(path: str, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins_before = json_encoder(path), TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, pieces, ids = [], [], []
            for row, own in enumerate(encoder(*text_bytes(batch.column(1)))):
                own = np.append(own, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append(row)
                    pieces.append((piece, start, len(part), zlib.crc32(part.tobytes())))
                    ids.append(part.view(np.int32) if with_ids else None)
            if not rows:
                continue
            piece, start, length, crc = np.array(pieces, np.int64).T
            bins, offsets, fills = best_fit(length, capacity)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc),
                 pa.array(ids, pa.list_(pa.int32())), pa.array(bins + bins_before), pa.array(offsets), pa.array(fills[bins])],
                ["id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset", "fill"])
            bins_before += len(fills)
        release_memory()

    return run


def _next_round(capacity: int):
    """Best fit over all sequences of one task; a sequence goes into the one that its first member names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("sequence_id", pa.int64()), ("fill", pa.int64())]))
        if len(rows):
            own = rows["sequence_id"].to_numpy()
            bins, offsets, fills = best_fit(rows["fill"].to_numpy(), capacity)
            names = np.zeros(len(fills), np.int64)
            names[bins[offsets == 0]] = own[offsets == 0]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(names[bins]), pa.array(offsets), pa.array(fills[bins])],
                                             ["sequence_id", "into", "shift", "fill"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
                   capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32, ids, sequence_id, offset``.

    A document is its token ids and ``end_id``; only longer ones than ``capacity`` are cut, into full
    pieces and a rest. ``start`` counts the document's ids before the piece, ``offset`` those before it
    in its sequence. Null and empty texts are the end id alone. Repeated rows are packed each; rows
    without an id too, with a null id. An empty table gives an empty result; other columns are not read.
    ``with_ids`` false leaves ``ids`` null, for when only the layout is wanted.
    """
    spark = docs.sparkSession
    ship_package(spark, fieldstone)
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    placed = saved(docs.mapInArrow(_packed_batches(tokenizer, end_id, capacity, with_ids), PIECES), "pieces")

    nearly_full = capacity - capacity // 256
    rest = placed.where((F.col("offset") == 0) & (F.col("fill") < nearly_full)).select("sequence_id", "fill")
    moves, left = None, rest.count()
    while left > 1:
        tasks = -(-left // ROUND_ITEMS)
        merged = saved(rest.repartition(tasks).mapInArrow(_next_round(capacity), "sequence_id long, into long, shift long, fill long"), "merged")
        step = merged.select(F.col("sequence_id").alias("into"), F.col("into").alias("final"), F.col("shift").alias("more"))
        moves = merged.select("sequence_id", "into", "shift") if moves is None else moves.join(step, "into", "left").select(
            "sequence_id", F.coalesce("final", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        rest = merged.where((F.col("shift") == 0) & (F.col("fill") < nearly_full)).select(F.col("into").alias("sequence_id"), "fill")
        before, left = left, rest.count()
        if tasks == 1 or left > 0.95 * before:
            break
    if moves is not None:
        placed = (placed.join(moves, "sequence_id", "left")
                  .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
                  .withColumn("sequence_id", F.coalesce("into", "sequence_id")))
    return placed.select("id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), with_ids=False)
    return packed.drop("ids").withColumnRenamed("id", "doc_id")
