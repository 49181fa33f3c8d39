"""Token-id files: writing tokenized documents in order of their ids, and reading them back.

A file begins with a length and a JSON head that holds the file's place in the corpus, the documents
(id and number of tokens) and the coded blocks (checksum, ids, bytes); the ids' frequencies and the
blocks follow. The ids are coded by :mod:`fieldstone.llm.tokencoder`. Bytes after the last block are
ignored.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import fieldstone
from fieldstone.llm.shared import map_batches, read_files, saved, write_files
from fieldstone.llm.texthash import text_bytes
from fieldstone.llm.tokencoder import decode_ids, encode_ids
from fieldstone.llm.tokens import json_encoder, tokenizer_path
from fieldstone.session import checkpoint_dir, ship_package
from fieldstone.sources.tables import read_table

FILE_IDS = 1 << 21


def _file(place: int, documents: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    frequencies, blocks = encode_ids(ids)
    head = json.dumps({"place": place, "documents": documents, "sizes": sizes, "frequencies": len(frequencies),
                       "blocks": [(crc, n, len(code)) for crc, n, code in blocks]})
    head = zlib.compress(head.encode())
    return struct.pack("<I", len(head)) + head + frequencies + b"".join(code for *_, code in blocks)


def read_file(content: bytes) -> tuple[int, list[int | None], list[int], np.ndarray]:
    """The file's place, its documents with their sizes, and all ids."""
    size, = struct.unpack_from("<I", content)
    head, begin, blocks = json.loads(zlib.decompress(content[4:4 + size])), 4 + size, []
    at = begin + head["frequencies"]
    frequencies = content[begin:at]
    for crc, n, length in head["blocks"]:
        blocks.append((crc, n, content[at:at + length]))
        at += length
    return head["place"], head["documents"], head["sizes"], decode_ids(frequencies, blocks)


def _tokenized_files(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, documents, parts = TaskContext.get().partitionId() << 32, 0, [], []

        def file() -> pa.RecordBatch:
            data = _file(place, documents, list(map(len, parts)), np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["file"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), json_encoder(path)(*text_bytes(batch.column(1))), strict=True):
                documents.append(doc_id)
                parts.append(np.append(ids, end_id))
                held += len(parts[-1])
                if held >= FILE_IDS:
                    yield file()
                    place, held, documents, parts = place + 1, 0, [], []
        if parts:
            yield file()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` into files in the new folder ``path``, in ascending order of their ids.

    Every document ends with ``end_id``; null and empty texts are that id alone. Rows without an id
    come first. Repeated rows follow each other. An empty table gives no file.
    """
    ship_package(docs.sparkSession, fieldstone)
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    write_files(ordered.mapInArrow(_tokenized_files(tokenizer, end_id), "file binary"), path)


def _documents(with_ids: bool):
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for content in batch.column(0):
            place, documents, sizes, ids = read_file(content.as_py())
            ends = np.cumsum(sizes)
            own = [ids[end - n:end] for n, end in zip(sizes, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([place] * len(own), pa.int64()), pa.array(documents, pa.int64()), pa.array(ends - sizes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()),
                 pa.array([x.view(np.int32) if with_ids else None for x in own], pa.list_(pa.int32()))],
                ["place", "id", "start", "n_tokens", "ids_crc32", "ids"])

    return convert


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``id, start, n_tokens, ids_crc32, ids`` per document; ``start`` counts the ids of all documents before it."""
    found = map_batches(read_files(spark, path), _documents(with_ids),
                        "place long, id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
    found = saved(found, "tokens")
    # One row per file is ordered here, not one per document.
    files = found.groupBy("place").agg(F.sum("n_tokens").alias("n"))
    files = files.select("place", (F.sum("n").over(Window.orderBy("place")) - F.col("n")).alias("before"))
    return found.join(files, "place").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` to token-id files and list what they hold as read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False).drop("ids").withColumnRenamed("id", "doc_id")
