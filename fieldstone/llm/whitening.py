"""Whitening of embeddings: pivoted Cholesky of the centred scatter, then one-sided Jacobi on its factor.

Spark sums the vectors, and then the products of their centred components, once each over all rows.
What leaves a task is one matrix of dims by dims sums, however many rows it read. The covariance V is
factored as ``V = L L'`` with pivoting, and Jacobi rotations make the columns of L orthogonal. Their
squared norms are V's eigenvalues and the normalised columns its eigenvectors, found without squaring
L again, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import fieldstone
from fieldstone.llm.shared import map_batches, saved
from fieldstone.llm.vectors import doubles, matrix
from fieldstone.session import ship_package
from fieldstone.sources.tables import read_table

#: Added to every scaled component, so that stored values are positive.
SHIFT = 1_000_000


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """A factor L, dims by rank, with ``v = L L'``; each step takes the largest diagonal entry left."""
    left, columns = v.copy(), []
    least = np.finfo(float).eps * len(v) * v.diagonal().max(initial=0)
    for _ in range(len(v)):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= least:
            break
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot], left[:, pivot] = 0, 0
    return np.stack(columns, axis=1) if columns else np.zeros((len(v), 0))


def jacobi_components(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor factor'``, falling, and its unit eigenvectors (a column each)."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                turned = True
                zeta = (bb - aa) / (2 * ab)
                t = (1 if zeta >= 0 else -1) / (abs(zeta) + np.hypot(1, zeta))
                c = 1 / np.hypot(1, t)
                columns[i], columns[j] = c * (a - t * b), c * (t * a + b)
        if not turned:
            break
    values = (columns ** 2).sum(1)
    order = np.argsort(-values, kind="stable")
    return values[order], (columns[order] / np.sqrt(values[order])[:, None]).T


def _scatter(vectors: DataFrame, n: int, sums: list) -> np.ndarray:
    """The covariance (divisor n) of the column ``vector``, whose components sum to ``sums``."""
    dims = len(sums)
    whole = isinstance(sums[0], int)
    ship_package(vectors.sparkSession, fieldstone)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((dims, dims))
        for batch in batches:
            own = centred(matrix(batch.column(0), len(batch)), n, sums, whole)
            if len(own):
                out += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(out.tolist(), pa.list_(pa.float64()))], ["i", "products"])

    parts = vectors.select("vector").mapInArrow(total, "i int, products array<double>")
    entries = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product"))
    v = np.zeros((dims, dims))
    for row in entries.collect():  # dims * dims rows
        v[row["i"], row["j"]] = row["product"] / n
    return (v + v.T) / 2


def centred(own: np.ndarray, n: int, sums: list, whole: bool) -> np.ndarray:
    """Vectors less their mean; whole numbers are subtracted before they are divided, so nothing cancels."""
    if not whole:
        return own - np.array(sums) / n
    mean = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums]) / n
    return (own - mean) - rest


def _sums(vectors: DataFrame) -> tuple[int, list]:
    """How many vectors there are, and the sum of each component."""
    kind = "decimal(38,0)" if vectors.schema["vector"].dataType.elementType.typeName() == "long" else "double"
    rows = (vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i")
            .agg(F.count("*").alias("n"), F.sum(F.col("x").cast(kind)).alias("total")).orderBy("i").collect())
    return (rows[0]["n"], [float(r["total"]) if kind == "double" else int(r["total"]) for r in rows]) if rows else (0, [])


def whiten(vectors: DataFrame, dims: int = 64, components: int = 32, scale: int = 64, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` for every usable vector.

    Components c become ``x = floor(scale * c) + SHIFT``; all ``n`` vectors are fitted. ``whitened``
    holds the centred vector's place on up to ``components`` principal axes, each with variance 1 over
    all vectors; ``explained`` each axis' share of the total variance; ``identity_error`` how far the
    covariance of ``whitened`` is from the identity at most. ``deviation`` is the exact
    ``sum((n * x - S) ** 2)`` with S the sums of x, and null where that exceeds a long.

    Vectors that are null, have another length than ``dims`` or hold null or non-finite components are
    left out. So are axes without variance: if all vectors are equal, the lists are empty. An empty table
    gives an empty result. Repeated rows count each, and ids are only passed on.
    """
    usable = vectors.select(F.col(f"`{id_col}`").alias("id"), doubles(vector_col).alias("vector")).where(F.size("vector") == dims)
    rows = usable.select("id", F.transform("vector", lambda c: F.floor(c * scale).cast("long") + SHIFT).alias("vector"))
    n, sums = _sums(rows)
    variance, axes = jacobi_components(pivoted_cholesky(_scatter(rows, n, sums))) if n else (np.zeros(0), np.zeros((dims, 0)))
    trace = variance.sum()
    variance, axes = variance[:components], axes[:, :components]
    to_white = axes / np.sqrt(variance)
    # Kept modulo 2**64: differences that fit a long come out right all the same.
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = matrix(batch.column(1), len(batch))
        if not len(own):
            return
        away = centred(own, n, sums, whole=True)
        fits = ((away * n) ** 2).sum(1) < 2.0**62
        scaled = np.where(fits[:, None], own * n - wrapped, 0)
        deviation = pa.array((scaled ** 2).sum(1), pa.int64(), mask=~fits)
        white = pa.array((away @ to_white).tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), deviation, white], ["id", "deviation", "vector"])

    white = saved(map_batches(rows, convert, f"id {rows.schema['id'].dataType.simpleString()}, deviation long, vector array<double>"), "white-vectors")
    error = float(np.abs(_scatter(white, *_sums(white)) - np.eye(len(variance))).max()) if len(variance) else 0.0
    explained = F.array(*(F.lit(float(v / trace)) for v in variance)) if len(variance) else F.array().cast("array<double>")
    return white.select("id", F.lit(n).cast("long").alias("n"), "deviation", F.col("vector").alias("whitened"), explained.alias("explained"),
                        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector of ``embeddings`` on its 32 strongest principal axes, a row per axis."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"))
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("axis", "on_axis")
    return (rows.select(F.col("id").alias("vec_id"), "n", "deviation", "identity_error", axes)
            .select("vec_id", (F.col("axis") + 1).alias("component"), "n", "deviation", "on_axis.whitened", "on_axis.explained", "identity_error"))
