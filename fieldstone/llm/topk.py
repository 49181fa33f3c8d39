"""Exact top-k inner-product search with a uniform threshold, in three phases.

Vectors are cut into slices of dimensions; a score is the sum of one partial score per slice.
Queries and candidates meet in blocks of bounded size.

1. Each query meets one block. That gathers the candidates that lead some slice and scores those in
   full. The k-th best of these scores is a safe cutoff: the answer holds no lower score.
2. The cutoff goes to all blocks with the queries. A candidate can only reach it if one of its
   partial scores reaches the cutoff's equal share, so each block collects the candidates that do.
3. Their scores are resolved in full; of each block's best k, the k best of all remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import fieldstone
from fieldstone.llm.shared import saved
from fieldstone.session import ship_package
from fieldstone.sources.tables import read_table

BLOCK = 4096
SLICES = 4
STEP = 256
KEYS = ["dims", "query_block", "block"]


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _best_of_block(k: int, with_cutoff: bool):
    """Per query, the k best candidates of the block among those that the phase has to look at."""
    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if len(queries) and len(others):
            dims = queries["dims"][0].as_py()
            asked, held = _matrix(queries["vector"], dims), _matrix(others["vector"], dims)
            ids, query_ids = others["id"].to_numpy(), queries["id"].to_numpy()
            small = float(np.abs(asked.astype(float)).max(initial=0)) * float(np.abs(held.astype(float)).max(initial=0)) * dims < 2**53
            asked, held = (x.astype(np.float64 if small else np.int64) for x in (asked, held))
            cutoffs = queries["cutoff"].to_numpy() if with_cutoff else None
            slices = [s for s in np.array_split(np.arange(dims), SLICES) if len(s)]
            for begin in range(0, len(asked), STEP):
                part = asked[begin:begin + STEP]
                partial = np.stack([part[:, s] @ held[:, s].T for s in slices])
                own = query_ids[begin:begin + STEP, None] == ids
                if with_cutoff:
                    look = (partial * len(slices) >= cutoffs[begin:begin + STEP, None]).any(0) & ~own
                else:
                    partial_of_others = np.where(own, -np.inf, partial)
                    leaders = np.argpartition(-partial_of_others, min(k, len(ids)) - 1, axis=2)[:, :, :k]
                    look = np.zeros(own.shape, bool)
                    for lead in leaders:
                        np.put_along_axis(look, lead, True, axis=1)
                    look &= ~own
                for row, chosen in enumerate(look):
                    chosen = np.flatnonzero(chosen)
                    scores = partial[:, row, chosen].sum(0).astype(np.int64)
                    best = np.lexsort((ids[chosen], -scores))[:k]
                    found["query_id"] += [query_ids[begin + row]] * len(best)
                    found["id"] += ids[chosen[best]].tolist()
                    found["score"] += scores[best].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return search


def _k_best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: int = 256) -> DataFrame:
    """``query_id, rank, id, score``: for each row where ``is_query`` holds, the k best other rows.

    Components become ``floor(scale * x)``, scores are integer inner products, ties go to the smaller
    id. Rows with a null id or vector, an empty vector, or a null or non-finite component take no part.
    Rows that share an id count once, with the smallest vector. Only vectors of equal length are
    compared. With fewer than k others, all are returned; an empty table gives an empty result.
    """
    ship_package(vectors.sparkSession, fieldstone)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    raw = F.col(f"`{vector_col}`").cast("array<double>")
    usable = vectors.where(is_query.isNotNull() & F.col(f"`{id_col}`").isNotNull() & (F.size(raw) > 0) & F.forall(raw, finite))
    rows = (usable.select(F.col(f"`{id_col}`").cast("long").alias("id"), is_query.alias("asks"),
                          F.transform(raw, lambda x: F.floor(x * scale).cast("long")).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).withColumn("dims", F.size("vector")))
    rows = saved(rows, "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asking // BLOCK) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("id", "vector", "dims", place(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.where("asks").select(*(F.col(c).alias(c) for c in ("id", "vector", "dims")), place(query_blocks).alias("query_block"), every(blocks).alias("block"))
    schema = "query_id long, id long, score long"

    near = F.col("block") == F.col("query_block") % blocks
    leaders = asked.where(near).groupBy(*KEYS).cogroup(held.where(near).groupBy(*KEYS)).applyInArrow(_best_of_block(k, with_cutoff=False), schema)
    cutoffs = _k_best(leaders, k).groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    informed = asked.join(saved(cutoffs, "cutoffs"), "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(-(2**62))))
    found = informed.groupBy(*KEYS).cogroup(held.groupBy(*KEYS)).applyInArrow(_best_of_block(k, with_cutoff=True), schema)
    return _k_best(found, k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector of ``embeddings``."""
    found = top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
