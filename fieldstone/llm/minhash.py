"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. Each text becomes a set of word shingles and a sketch: the hash range is cut into 128 bins, the
   smallest hash of each bin is kept, and empty bins borrow from full ones (optimal densification).
2. Documents with equal sets form one class, so any number of copies costs one representative.
3. The sketch gives 32 bands of 4 bins. Two sets with similarity 0.8 share no band once in 20
   million cases. Within a bucket (band and value) every document is paired with one of its hubs only.
4. Pairs are confirmed on full sets and linked into components.
5. A bucket whose documents are now in several components may still hide a link between two of
   them. There, the documents outside the largest component are compared with the others, in blocks
   of bounded size; a pair is compared in the first band that it shares. Only links are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import fieldstone
from fieldstone.llm.components import connected_components
from fieldstone.llm.shared import free_name, map_batches, saved
from fieldstone.llm.texthash import mix, shingle_sets, text_bytes
from fieldstone.session import ship_package
from fieldstone.sources.tables import read_table

BINS = 128
BANDS = 32
HUB_ORDERS = 4
BLOCK_SHINGLES = 1 << 19
SKETCH = "id long, n_shingles long, digest binary, sketch binary"


@lru_cache(2)
def _detours(tries: int) -> np.ndarray:
    """For each bin, the bins it tries to borrow from while its own is empty."""
    at = np.arange(BINS, dtype=np.uint64)[:, None] * np.uint64(1 << 32) + np.arange(1, tries + 1, dtype=np.uint64)
    return (mix(at) % np.uint64(BINS)).astype(np.int64)


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """16 bits for each of the 128 bins of a sorted, non-empty set of 64-bit hashes."""
    bins = np.arange(BINS, dtype=np.uint64)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    at = np.searchsorted(shingles, bins << shift)
    values = shingles[np.minimum(at, len(shingles) - 1)]
    full = np.flatnonzero(values >> shift == bins)
    if len(full) < BINS:
        filled = np.zeros(BINS, bool)
        filled[full] = True
        empty, tries = np.flatnonzero(~filled), 16
        while len(empty):
            found = filled[_detours(tries)[empty]]
            done = found.any(1)
            values[empty[done]] = values[_detours(tries)[empty[done], found[done].argmax(1)]]
            empty, tries = empty[~done], tries * 16
    return (mix(values) >> np.uint64(48)).astype(np.uint16)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, digest, sketch`` for rows ``id, text``; digest and sketch are null for empty sets."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, digests, rows = [], [], []
        for shingles in shingle_sets(*text_bytes(batch.column(1)), words):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            rows.append(sketch_of(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                          pa.array(rows, pa.binary())], ["id", "n_shingles", "digest", "sketch"])

    return map_batches(docs, convert, SKETCH)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, shingles, sketch`` for rows ``id, text`` with words: the sorted 64-bit hashes as bytes, and their sketch."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [(i, s.tobytes(), sketch_of(s).tobytes())
                 for i, s in zip(batch.column(0).to_pylist(), shingle_sets(*text_bytes(batch.column(1)), words), strict=True) if len(s)]
        if found:
            ids, sets, sketched = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary()), pa.array(sketched, pa.binary())],
                                             ["id", "shingles", "sketch"])

    return map_batches(docs, convert, "id long, shingles binary, sketch binary")


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether intersections of ``shared`` elements make sets of ``a`` and ``b`` elements similar enough."""
    return 100 * shared >= percent * (a + b - shared)


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b, set_a, set_b`` whose full sets are similar enough."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            keep.append(bool(similar(np.count_nonzero(y[at] == x), len(x), len(y), percent)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(pairs.select("a", "b", "set_a", "set_b"), convert, "a long, b long")


def _block_links(percent: int):
    """Links between the queries and the other documents of one block of a bucket."""
    def compare(table: pa.Table) -> pa.Table:
        ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
        query, band = table["query"].to_numpy(), table["band"][0].as_py()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"].combine_chunks()]
        bands = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, BANDS)
        sizes = np.array([len(s) for s in sets])
        others = np.flatnonzero(~query)
        a, b = [], []
        for q in np.flatnonzero(query):
            small, large = np.minimum(sizes[others], sizes[q]), np.maximum(sizes[others], sizes[q])
            near = others[(groups[others] != groups[q]) & (100 * small >= percent * large)]
            near = near[(bands[near] == bands[q]).argmax(1) == band]
            if len(near):
                every = np.concatenate([sets[i] for i in near])
                at = np.minimum(np.searchsorted(sets[q], every), sizes[q] - 1)
                starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
                shared = np.add.reduceat((sets[q][at] == every).astype(np.int64), starts)
                linked = near[similar(shared, sizes[near], sizes[q], percent)]
                one_each = linked[np.unique(groups[linked], return_index=True)[1]]
                a += [ids[q]] * len(one_each)
                b += ids[one_each].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _hidden_links(banded: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a bucket but not yet a component (step 5)."""
    member = banded.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    inside = member.groupBy("band", "value", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    open_buckets = (inside.groupBy("band", "value")
                    .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"),
                         F.sum("weight").alias("all_weight"), F.max(F.struct("n", "component", "weight")).alias("top"))
                    .where("parts > 1")
                    .select("band", "value", "main",
                            F.ceil(F.col("all_weight") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                            F.ceil((F.col("all_weight") - F.col("top.weight")) / BLOCK_SHINGLES).cast("int").alias("query_blocks")))
    member = saved(member.join(open_buckets, ["band", "value"]), "open-buckets")
    span = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n)).cast("int")
    as_other = member.select("*", own("blocks", 1).alias("block"), F.explode(span("query_blocks")).alias("query_block"), F.lit(False).alias("query"))
    as_query = (member.where("component <> main")
                .select("*", own("query_blocks", 2).alias("query_block"), F.explode(span("blocks")).alias("block"), F.lit(True).alias("query")))
    rows = as_other.unionByName(as_query).select("band", "value", "block", "query_block", "id", "component", "query")
    ship_package(banded.sparkSession, fieldstone)
    return (rows.join(sets, "id").groupBy("band", "value", "block", "query_block")
            .applyInArrow(_block_links(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a component is what links connect, named by its
    smallest id, which is the document to keep. Null and empty texts have an empty set and are linked
    with nothing. Repeated rows of one id share its component and stay or go together. Rows without
    an id never link and are kept. An empty table gives an empty result; other columns are not read.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sketched = saved(sketches(docs, words), "sketches")
    classes = saved(sketched.where("id is not null and digest is not null").groupBy("digest")
                    .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")

    width = 2 * BINS // BANDS
    pieces = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.substring(F.col("sketch"), k * width + 1, F.lit(width)))
    banded = classes.select("id", "n_shingles", F.posexplode(pieces).alias("band", "value"))
    rank = lambda: F.struct(F.xxhash64(F.pmod("band", F.lit(HUB_ORDERS)), "id"), "id")
    hubs = (banded.groupBy("band", "value").agg(F.min(rank()).getField("id").alias("hub"), F.count("*").alias("n"), F.max("n_shingles").alias("most"))
            .where("n > 1").select("band", "value", "hub"))
    banded = saved(banded.join(hubs, ["band", "value"]), "buckets")

    members = banded.select("id").distinct()
    sets = saved(full_sets(docs.join(members, "id").groupBy("id").agg(F.max("text").alias("text")), words), "sets")
    pairs = banded.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    pairs = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
             .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a"))
    links = saved(_confirmed(pairs, percent), "confirmed")
    found = saved(connected_components(links), "stars")
    hidden = _hidden_links(banded, found, sets, percent)
    found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(hidden))

    named = (classes.select("digest", F.col("id").alias("node")).join(found, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component")))
    return (sketched.join(named, "digest", "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without those that :func:`near_duplicates` does not keep."""
    gone = free_name(docs, "gone")
    dropped = near_duplicates(docs, id_col, text_col, words, percent).where(~F.col("kept")).select(F.col("id").alias(gone)).distinct()
    return docs.join(dropped, F.col(f"`{id_col}`") == F.col(f"`{gone}`"), "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on two-word shingles."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=2)
    return found.withColumnRenamed("id", "doc_id")
