"""Sentencepiece encoding that keeps where in the original text each piece comes from, and decoding.

Texts are normalised by the model's own character map, which records the source byte of every byte
it writes (:mod:`fieldstone.llm.charmap`). The bytes of the pieces then tile the normalised text, so
their running lengths lead back to byte ranges of the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.llm.charmap import SPACE_MARK, CharMap
from fieldstone.llm.shared import map_batches
from fieldstone.llm.tokens import WordEncoder, tokenizer_path
from fieldstone.sources.tables import read_table

_MARK = SPACE_MARK.encode()


class PieceModel:
    """A sentencepiece BPE model file that begins texts with a space and keeps all white space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        spec = model.normalizer_spec
        if not spec.add_dummy_prefix or spec.remove_extra_whitespaces:
            raise ValueError("the model must add a leading space and keep repeated white space")
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.charmap = CharMap(spec.precompiled_charsmap)
        self.end_id = self.processor.eos_id()
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE_MARK, " ").encode()) for p in model.pieces])
        self.decimals = [str(i) for i in range(len(model.pieces))]
        space_only = np.zeros(256, bool)
        space_only[0x20] = True
        self.encoder = WordEncoder(self._encode_words, space_only, marks_apart=False)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Each word begins with a space, which the processor adds again, but not to an empty text."""
        found = self.processor.encode([w[1:] for w in words], num_threads=1)
        return [ids or [self.processor.piece_to_id(SPACE_MARK)] for ids in found]

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as it is encoded, spaces for space marks, and the source byte of each byte and of the end."""
        if not text:
            return b"", np.zeros(1, np.int64)
        out, source = self.charmap(text)
        out, source = b" " + out, np.concatenate(([0], source))
        if _MARK in out:
            whole = np.frombuffer(out, np.uint8)
            drop = np.flatnonzero((whole[:-2] == _MARK[0]) & (whole[1:-1] == _MARK[1]) & (whole[2:] == _MARK[2]))
            source = np.delete(source, np.concatenate((drop + 1, drop + 2)))
            out = out.replace(_MARK, b" ")
        return out, source

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text, its ids and the source bytes between them: piece k covers ``[edges[k], edges[k + 1])``."""
        parts, sources = zip(*map(self.normalised, texts), strict=True)
        offsets = np.cumsum([0, *map(len, parts)])
        for ids, source in zip(self.encoder(np.frombuffer(b"".join(parts), np.uint8), offsets), sources, strict=True):
            yield ids, source[np.concatenate(([0], np.cumsum(self.widths[ids])))] if len(ids) else source


@lru_cache(2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def _round_trip(path: str, with_pieces: bool):
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            ids, edges, sizes, digests = [], [], [], []
            for own, edge in model.encode([(t or "").encode() for t in part.column(1).to_pylist()]):
                ids.append([*own.tolist(), model.end_id])
                sizes.append(len(ids[-1]))
                digests.append(hashlib.sha256(" ".join([model.decimals[i] for i in ids[-1]]).encode()).hexdigest())
                edges.append(edge if with_pieces else None)
            decoded = model.processor.decode(ids, num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(decoded, pa.string()),
                 pa.array(ids if with_pieces else [None] * len(ids), pa.list_(pa.int32())), pa.array(edges, pa.list_(pa.int64()))],
                ["id", "n_tokens", "ids_sha256", "decoded", "ids", "edges"])

    return convert


def encode_and_decode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", with_pieces: bool = True) -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded, ids, edges`` for every row of ``docs``.

    ``ids`` ends with the model's end id; piece k comes from the bytes ``[edges[k], edges[k + 1])`` of
    the UTF-8 text. ``ids_sha256`` is the digest of the decimal ids joined by one space, ``decoded``
    the text that the ids decode to. Null texts are empty and have the end id only. Rows are handled
    one by one, so repeated rows and null ids change nothing; other columns are not read.
    ``with_pieces`` false leaves ``ids`` and ``edges`` null.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return map_batches(docs, _round_trip(model, with_pieces),
                       "id long, n_tokens long, ids_sha256 string, decoded string, ids array<int>, edges array<long>")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"), with_pieces=False)
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
