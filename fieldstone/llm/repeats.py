"""Removal of passages that also start earlier in the corpus, by a run-length suffix index.

A byte goes when a string of ``length`` bytes that covers it also starts earlier (in a document with
a smaller id, or further ahead in the same one). Matches are exact and never cross documents.

1. Every window of ``length`` bytes has an anchor, the smallest hash among its 32-byte strings. A run
   of windows with one anchor is a span; equal windows have equal anchors, wherever they are, and no
   two windows of one span are equal. Only
   digests of spans are shuffled. A span that occurs earlier as a whole is a repeat as a whole.
2. What remains open are spans that share an anchor but differ, as at the ends of a copied passage.
   Their texts meet by anchor and go through a run-compressed Burrows-Wheeler index, which streams
   them and marks every window that also starts earlier (:mod:`fieldstone.llm.runindex`).
3. The marked ranges of each document are merged and cut out.

Repeats within an Arrow batch are settled before the shuffle, so a passage that a third of all
documents holds reaches its task once per batch. Where more than ``CROWDED`` different spans share
an anchor, their windows travel on their own, by their content, instead of all together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import fieldstone
from fieldstone.llm.runindex import RunLengthIndex
from fieldstone.llm.shared import map_batches, saved
from fieldstone.llm.texthash import chunks, mix, sliding_min, text_bytes, window_hashes
from fieldstone.session import ship_package
from fieldstone.sources.tables import read_table

GRAM = 32
CROWDED = 20_000
PACKED = "part int, anchors binary, digests binary, ids binary, starts binary, counts binary"
FOUND = "id long, start long, n int, anchor long, crowded boolean"
_WIDTHS = {"anchors": 6, "digests": 6, "ids": 8, "starts": 4, "counts": 2}


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, byte by byte of all values, which compresses better."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(rows: list[bytes], width: int) -> np.ndarray:
    out = [np.zeros((len(r) // width, 8), np.uint8) for r in rows]
    for values, row in zip(out, rows, strict=True):
        values[:, :width] = np.frombuffer(row, np.uint8).reshape(width, -1).T
    return np.concatenate(out).view("<u8").ravel() if out else np.zeros(0, np.uint64)


def _firsts(keys: list[np.ndarray], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and place, where keys begin, and which places come after their key's first one."""
    order = np.lexsort((starts, ids, *reversed(keys)))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = (ids[order] != ids[order[head]]) | (starts[order] != starts[order[head]])
    return order, new, later


def _spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, offset in its text, window count, anchor and digest of every span."""
    found = []
    for begin, end in chunks(offsets, 1 << 18):
        own = offsets[begin:end + 1] - offsets[begin]
        part = data[offsets[begin]:offsets[end]]
        if len(part) < length:
            continue
        grams = window_hashes(part, GRAM)
        place_bits = np.uint64(len(grams).bit_length())
        places = np.arange(len(grams), dtype=np.uint64)  # in the low bits: of equal hashes, the first is the anchor
        anchors = sliding_min(grams >> place_bits << place_bits | places, length - GRAM + 1)
        new = np.ones(len(anchors), bool)
        new[1:] = anchors[1:] != anchors[:-1]
        for cut in (own[:-1], np.maximum(own[1:] - length + 1, own[:-1])):
            new[cut[cut < len(new)]] = True
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(anchors)))
        anchors = grams[(anchors[starts] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)]
        row = np.searchsorted(own, starts, "right") - 1
        whole = starts + length <= own[row + 1]
        row, starts, counts, anchors = row[whole], starts[whole], counts[whole], anchors[whole]
        digest, last = counts.astype(np.uint64), length - GRAM
        for edge in (starts, starts + counts - 1):
            for step in (*range(0, last, GRAM), last):
                digest = mix(digest * np.uint64(3) + grams[edge + step])
        found.append((row + begin, starts - own[row], counts, mix(anchors), digest))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 5


def _span_digests(length: int, parts: int):
    """Spans of a batch, packed by part; those that repeat within the batch go as settled (no digest)."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, starts, counts, anchors, digests = _spans(*text_bytes(batch.column(1)), length)
        if not len(rows):
            return
        ids = batch.column(0).to_numpy(zero_copy_only=False)[rows]
        order, _, later = _firsts([anchors, digests], ids, starts)
        out = []
        for chosen, settled in ((order[~later], False), (order[later], True)):
            part = anchors[chosen] % np.uint64(parts) if not settled else mix(ids[chosen].astype(np.uint64)) % np.uint64(parts)
            by_part = np.argsort(part, kind="stable")
            chosen, part = chosen[by_part], part[by_part]
            cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else [0]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pick = chosen[a:b]
                columns = {"anchors": anchors, "digests": digests, "ids": ids, "starts": starts, "counts": counts}
                out.append({"part": int(part[a])} | {k: b"" if settled and k in ("anchors", "digests") else _pack(v[pick], _WIDTHS[k])
                                                    for k, v in columns.items()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("part", pa.int32()), *((k, pa.binary()) for k in _WIDTHS)]))

    return convert


def _ranges(ids, starts, counts, anchors=None, crowded=None) -> pa.Table:
    return pa.table({"id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()), "n": pa.array(counts, pa.int32()),
                     "anchor": pa.nulls(len(ids), pa.int64()) if anchors is None else pa.array(anchors, pa.int64()),
                     "crowded": pa.nulls(len(ids), pa.bool_()) if crowded is None else pa.array(crowded, pa.bool_())})


def _settle(table: pa.Table) -> pa.Table:
    """Of the spans of one part: whole repeats (no anchor), and spans to compare with others of their anchor."""
    rows = table.to_pylist()
    done = [r for r in rows if not r["anchors"]]
    rows = [r for r in rows if r["anchors"]]
    settled = [_unpack([r[k] for r in done], _WIDTHS[k]).astype(np.int64) for k in ("ids", "starts", "counts")]
    anchors, digests, ids, starts, counts = (_unpack([r[k] for r in rows], w) for k, w in _WIDTHS.items())
    ids, starts, counts = (x.astype(np.int64) for x in (ids, starts, counts))
    if not len(ids):
        return _ranges(*settled)
    order, new, later = _firsts([anchors, digests], ids, starts)
    grouped = anchors[order]
    group = np.cumsum(np.concatenate(([False], grouped[1:] != grouped[:-1])))
    different = np.bincount(group, new)[group]
    still_open = new & (different > 1)
    repeats, rivals = order[later], order[still_open]
    return pa.concat_tables([_ranges(*settled), _ranges(ids[repeats], starts[repeats], counts[repeats]),
                             _ranges(ids[rivals], starts[rivals], counts[rivals], anchors[rivals].astype(np.int64),
                                     different[still_open] > CROWDED)])


def _cut_pieces(length: int):
    """The texts of open spans; of crowded ones, each window that is first in its batch."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, windows = [], {}
        for row_id, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            text = (text or "").encode()
            for span in spans:
                start, n = span["start"], span["n"]
                piece = text[start:start + n + length - 1]
                if not span["crowded"]:
                    rows.append((span["anchor"], row_id, start, piece))
                    continue
                for k, key in enumerate(window_hashes(np.frombuffer(piece, np.uint8), length).view(np.int64).tolist()):
                    place, window = (row_id, start + k), piece[k:k + length]
                    first = windows.setdefault((key, window), place)
                    if first != place:
                        windows[key, window] = min(first, place)
                        rows.append((key, *max(first, place), None))
        rows += [(key, *place, window) for (key, window), place in windows.items()]
        for at in range(0, len(rows), 50_000):
            columns = zip(*rows[at:at + 50_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                             ["anchor", "id", "start", "piece"])

    return convert


def _index_pieces(length: int):
    """Ranges of windows in the pieces of one part that also start earlier."""
    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_null(table["piece"]))
        settled = _ranges(known["id"], known["start"], np.ones(len(known), np.int32))
        # Repeated rows of one document send the same pieces, which are no repeats of each other.
        table = table.filter(pa.compute.is_valid(table["piece"])).group_by(["id", "start", "piece"]).aggregate([])
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
        data, offsets = text_bytes(table["piece"])
        if len(data) < length:
            return settled
        # Pieces without a window whose hash occurs twice can't match, and stay out of the index.
        keys = window_hashes(data, length)
        inside = np.ones(len(keys), bool)
        for end in (offsets[1:-1, None] - np.arange(1, length)).ravel():
            inside[end] = False
        places = np.flatnonzero(inside)
        order = np.argsort(keys[places])
        same = keys[places[order[1:]]] == keys[places[order[:-1]]]
        twice = np.concatenate((places[order[1:]][same], places[order[:-1]][same]))
        chosen = np.unique(np.searchsorted(offsets, twice, "right") - 1)
        if not len(chosen):
            return settled
        lengths = np.diff(offsets)[chosen]
        texts = np.concatenate([data[offsets[k]:offsets[k + 1]] for k in chosen])
        text, offset = RunLengthIndex(texts, lengths, length).earlier_matches()
        order = np.lexsort((offset, text))
        text, offset = text[order], offset[order]
        heads = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (offset[1:] != offset[:-1] + 1)))) if len(text) else text
        counts = np.diff(np.append(heads, len(text)))
        own = chosen[text[heads]]
        return pa.concat_tables([settled, _ranges(ids[own], starts[own] + offset[heads], counts)])

    return compare


def _cut_out(length: int, whole_characters: bool):
    """Merge the repeated ranges of each text and remove them; the row's other columns pass through."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, removed, spans, kept = [], [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            text = (text.as_py() or "").encode()
            merged: list[list[int]] = []
            if ranges.is_valid:
                starts = ranges.values.field("start").to_numpy()
                ends = np.minimum(starts + ranges.values.field("n").to_numpy() + length - 1, len(text))
                order = np.argsort(starts)
                for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    elif a < b:
                        merged.append([a, b])
            if whole_characters:
                inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
                for r in merged:
                    while inside(r[0]):
                        r[0] += 1
                    while inside(r[1]):
                        r[1] -= 1
            cuts = [0, *(x for r in merged for x in r), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary()), batch.column(3)],
            ["id", "n_bytes", "n_removed", "spans", "kept", "row"])

    return convert


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                      carry: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """``id, n_bytes, n_removed, spans, kept, row`` for every row of ``docs``.

    ``spans`` lists the maximal removed ranges ``[start, end)`` in bytes of the UTF-8 text, ``kept``
    is the rest, and ``row`` holds the columns named in ``carry``. A range may begin or end within a
    character; with ``whole_characters`` such a character stays. Null texts are empty. Repeated rows of one id are the same document: none counts as
    earlier than the other. Rows without an id stay whole and are no source of matches. Texts shorter
    than ``length`` stay whole. An empty table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark, fieldstone)
    row = F.struct(*(F.col(f"`{c}`") for c in carry)) if carry else F.lit(None).cast("int")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"), row.alias("row"))
    docs = rows.select("id", "text")
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.where("id is not null")
    found = saved(map_batches(placed, _span_digests(length, parts), PACKED).groupBy("part").applyInArrow(_settle, FOUND), "spans")

    wanted = found.where("anchor is not null").groupBy("id").agg(F.collect_list(F.struct("start", "n", "anchor", "crowded")).alias("spans"))
    pieces = map_batches(placed.join(wanted, "id"), _cut_pieces(length), "anchor long, id long, start long, piece binary")
    indexed = (pieces.withColumn("part", F.pmod("anchor", F.lit(parts))).groupBy("part").applyInArrow(_index_pieces(length), FOUND))

    ranges = (found.where("anchor is null").unionByName(indexed).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("ranges")))
    schema = StructType.fromDDL("id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")
    return map_batches(rows.join(ranges, "id", "left").select("id", "text", "ranges", "row"), _cut_out(length, whole_characters),
                       schema.add("row", rows.schema["row"].dataType))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with every column and row, its texts without repeated passages. An ``n_chars`` column is counted anew."""
    found = repeated_passages(docs, id_col, text_col, length, carry=docs.columns, whole_characters=True)
    text = F.when(F.col(f"row.`{text_col}`").isNotNull(), F.col("kept").cast("string"))
    changed = {text_col: text} | ({"n_chars": F.when(text.isNotNull(), F.length(text).cast("long"))} if "n_chars" in docs.columns else {})
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of each document."""
    found = repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
