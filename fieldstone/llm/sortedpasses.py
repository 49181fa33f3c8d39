"""Near duplicates among labelled vectors, by sorted projection passes.

Each pass hashes every vector to the signs of 63 random projections, which near vectors mostly share,
and orders all vectors by label and hash. A vector is compared, in full, with the ``WINDOW`` places
behind it. Near vectors that one pass puts far apart are close in another.

Every vector knows its place in all passes before any comparison. So a pass can leave out pairs that
an earlier one already compared, and count each vector's links without a list of pairs. For the
classes of linked vectors it passes on one edge a vector, to the smallest id it reaches within a block.
Blocks hold a fixed number of places in that order, whatever labels or groups they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import fieldstone
from fieldstone.llm.components import connected_components
from fieldstone.llm.shared import map_batches, saved
from fieldstone.llm.vectors import doubles, matrix
from fieldstone.session import ship_package
from fieldstone.sources.tables import read_table

PASSES = 10
WINDOW = 1024
BLOCK = 4096
BITS = 63
STEP = 256
SIMILAR = 0.98


def _hashes(vectors: np.ndarray, passes: int) -> np.ndarray:
    """A row of ``passes`` hashes per vector; the planes depend on the number of dimensions alone."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], passes * BITS))
    signs = (vectors @ planes > 0).reshape(-1, passes, BITS)
    return signs @ (np.int64(1) << np.arange(BITS - 1, -1, -1))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows whose vectors have the same length, and those vectors scaled to length 1."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        own = matrix(column.take(pa.array(rows)), len(rows))
        own = own / np.abs(own).max(1, keepdims=True)
        yield rows, own / np.sqrt((own * own).sum(1, keepdims=True))


def _places(vectors: DataFrame, passes: int) -> DataFrame:
    """``id, places``: each vector's place in the order of every pass."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, own in _by_length(batch.column(2)):
            for a in range(0, len(rows), STEP * 4):
                some = rows[a:a + STEP * 4]
                at = pa.array(np.repeat(some, passes))
                yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(passes, dtype=np.int32), len(some))), batch.column(1).take(at),
                                                  pa.array(_hashes(own[a:a + STEP * 4], passes).ravel()), batch.column(0).take(at)],
                                                 ["pass", "label", "hash", "id"])

    hashed = map_batches(vectors.select("id", "label", "vector"), convert, "pass int, label string, hash long, id long")
    order = saved(hashed.orderBy("pass", "label", "hash", "id").select("pass", "id", F.monotonically_increasing_id().alias("at")), "vector-order")
    # The row number within a partition is in the lower 33 bits. One row per partition and pass comes to the driver.
    part = F.shiftright("at", 33)
    sizes = order.groupBy(part.alias("part"), "pass").agg(F.count("*").alias("n"), F.min("at").alias("first")).orderBy("first").collect()
    begins, seen = [], {}
    for row in sizes:
        begins.append((row["part"], row["pass"], seen.get(row["pass"], 0) - row["first"]))
        seen[row["pass"]] = seen.get(row["pass"], 0) + row["n"]
    shift = order.sparkSession.createDataFrame(begins, "part long, pass int, shift long")
    placed = order.withColumn("part", part).join(F.broadcast(shift), ["part", "pass"])
    return placed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pass", (F.col("at") + F.col("shift")).alias("place")))).place.alias("places"))


def _least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a-b, the smallest node that each reaches."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, least[a], low)
        np.minimum.at(after, least[b], low)
        after = after[after]
        if (after == least).all() and (after[a] == after[b]).all():
            return after
        least = after


def _compare(number: int, window: int, similar: float):
    """Within a block of pass ``number``, count links that no earlier pass saw and find linked vectors."""
    def links(block: pa.Table) -> pa.Table:
        places = matrix(block["places"], len(block))
        order = np.argsort(places[:, number])
        block, places = block.take(pa.array(order)).combine_chunks(), places[order]
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        label = block["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        own_block = block["own"].to_numpy(zero_copy_only=False)
        ends_a, ends_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        n_links = np.zeros(len(ids), np.int64)
        for rows, vectors in _by_length(block["vector"].combine_chunks()):
            at = places[rows, number]
            for begin in range(0, len(rows), STEP):
                end = min(begin + STEP, len(rows))
                stop = int(np.searchsorted(at, at[end - 1] + window, "right"))
                a, b = np.nonzero(vectors[begin:end] @ vectors[begin:stop].T >= similar)
                a, b = rows[a + begin], rows[b + begin]
                keep = (a < b) & own_block[a] & (label[a] == label[b]) & (places[b, number] - places[a, number] <= window)
                a, b = a[keep], b[keep]
                ends_a.append(a)
                ends_b.append(b)
                new = np.ones(len(a), bool)
                for earlier in range(number):
                    new &= np.abs(places[a, earlier] - places[b, earlier]) > window
                np.add.at(n_links, a[new], copies[b[new]])
                np.add.at(n_links, b[new], copies[a[new]])
        by_id = np.argsort(ids)
        rank = np.empty_like(by_id)
        rank[by_id] = np.arange(len(ids))
        least = ids[by_id][_least_reached(len(ids), rank[np.concatenate(ends_a)], rank[np.concatenate(ends_b)])[rank]]
        told = np.flatnonzero((n_links > 0) | (least != ids))
        return pa.table({"id": ids[told], "n_links": n_links[told], "least": least[told]})

    return links


def near_vectors(vectors: DataFrame, similar: float = SIMILAR, passes: int = PASSES, window: int = WINDOW, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id, n_links, component_id, kept`` for every id of ``vectors``.

    Two vectors are linked if their labels are equal, their cosine in double precision is ``similar`` or
    more, and some pass puts them within ``window`` places. ``n_links`` counts the linked others,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the one that has it.

    Equal vectors with equal labels are always linked; they are compared once, as one. All links of a
    group of near vectors are found while it is not much larger than ``window * passes``; of larger
    groups each member counts the links found, and the group still holds together. Vectors that are
    null, empty, zero, or hold null or non-finite components link with nothing, nor do rows without a
    label or id. Rows that share an id are one vector, the smallest usable one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark, fieldstone)
    clean = doubles(vector_col)
    usable = F.when(F.exists(clean, lambda x: x != 0) & F.col(f"`{label_col}`").isNotNull() & F.col(f"`{id_col}`").isNotNull(),
                    F.struct(F.col(f"`{label_col}`").cast("string").alias("label"), clean.alias("vector")))
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), usable.alias("v")).groupBy("id").agg(F.min("v").alias("v"))
    rows = saved(rows.select("id", "v.label", "v.vector"), "labelled-vectors")
    distinct = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = saved(distinct, "distinct-vectors")
    placed = saved(distinct.join(_places(distinct, passes), "id"), "placed-vectors")

    found = []
    for number in range(passes):
        place = F.col("places")[number]
        block = F.floor(place / BLOCK)
        # Each block also reads the window behind it.
        reads = F.sequence(F.greatest(F.floor((place - window) / BLOCK), F.lit(0)), block)
        dealt = placed.select("*", block.alias("home"), F.explode(reads).alias("block")).withColumn("own", F.col("home") == F.col("block")).drop("home")
        links = dealt.groupBy("block").applyInArrow(_compare(number, window, similar), "id long, n_links long, least long")
        found.append(saved(links, "vector-links"))
    every = found[0]
    for links in found[1:]:
        every = every.unionByName(links)
    counts = every.groupBy("id").agg(F.sum("n_links").alias("found"))
    components = connected_components(every.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    classes = (distinct.join(counts, "id", "left").join(components, "id", "left")
               .select("label", "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classes of near vectors in ``embeddings``."""
    return near_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
