"""Products to recommend to each shopper, from what is ordered together.

Two products are linked by the number of orders that hold both. A shopper's score for a product is the
sum of its links to the products that they bought: a product of two matrices, purchases and links. Every
purchase meets all links of its product, far too many rows to store. So blocks of shoppers meet blocks of
linked products, each pair of blocks is multiplied in memory, and only each shopper's best scores leave it.

The recommendations are stored as a wide-column table with one row per shopper, ordered by row key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import fieldstone
from fieldstone.session import ship_package
from fieldstone.sources.store import replace_table
from fieldstone.sources.tables import Tables

TABLE = "PersonalizedProducts"
#: What a cell of the column family holds, as JSON; its qualifier is the rank.
CELL = "product_id bigint, score bigint"
#: About how many purchases, and how many links, one block holds.
BLOCK_ROWS = 2_000_000
#: Links of a block are a full matrix up to this many cells, else only those that exist are visited.
FULL_CELLS = 16_000_000
#: How many numbers are added up at a time.
CHUNK = 2_000_000


def product_links(order_items: DataFrame) -> DataFrame:
    """product_id, linked, links: in how many orders two different products occur together, in both directions."""
    baskets = order_items.select("order_id", "product_id").distinct()
    others = baskets.select("order_id", F.col("product_id").alias("linked"))
    pairs = (baskets.join(others, "order_id").where(F.col("product_id") < F.col("linked"))
             .groupBy("product_id", "linked").agg(F.count("*").alias("links")))
    ways = F.array(F.struct("product_id", "linked"), F.struct(F.col("linked").alias("product_id"), F.col("product_id").alias("linked")))
    return pairs.select(F.explode(ways).alias("way"), "links").select("way.*", "links")


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of shoppers whose ``sizes`` add up to ``CHUNK`` at most, or of one shopper."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK, "right")))
        yield start, stop
        start = stop


def _best_in_block(most: int, full_cells: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Multiply a block of purchases (user_id, products) by one of links (product_id, linked, links)."""
    def lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        values = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
        return np.concatenate([np.diff(c.offsets.to_numpy()) for c in column.chunks]), values

    def best(users: pa.Table, links: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if users.num_rows and links.num_rows:
            (n_links, linked), (_, weights), (n_bought, bought) = lists(links["linked"]), lists(links["links"]), lists(users["products"])
            products, first = links["product_id"].to_numpy(), np.cumsum(n_links) - n_links
            columns, linked = np.unique(linked, return_inverse=True)
            user, width = np.repeat(np.arange(len(n_bought)), n_bought), len(columns)
            at = np.minimum(np.searchsorted(columns, bought), width - 1)
            owned = np.sort((user * width + at)[columns[at] == bought])
            order = np.argsort(products)
            row = order[np.minimum(np.searchsorted(products, bought, sorter=order), len(order) - 1)]
            has_links = products[row] == bought
            user, row = user[has_links], row[has_links]
            full = None
            if len(products) * width <= full_cells:
                full = np.zeros((len(products), width), np.int64)
                full[np.repeat(np.arange(len(products)), n_links), linked] = weights
            shoppers, starts = np.unique(user, return_index=True)
            ends = np.append(starts, len(user))
            sizes = np.diff(ends) * width if full is not None else np.add.reduceat(n_links[row], starts) if len(user) else starts
            for a, b in _chunks(sizes):
                rows, own = row[ends[a]:ends[b]], owned[slice(*np.searchsorted(owned, (shoppers[a] * width, (shoppers[b - 1] + 1) * width)))]
                if full is not None:
                    scores = np.add.reduceat(full[rows], starts[a:b] - starts[a], axis=0)
                    scores[np.searchsorted(shoppers[a:b], own // width), own % width] = 0
                    # One number orders by score, then by the smaller product.
                    ranked = np.where(scores > 0, scores * width + np.arange(width)[::-1], -1)
                    if width > most:
                        ranked = np.partition(ranked, width - most, axis=1)[:, width - most:]
                    who, place = np.nonzero(ranked >= 0)
                    ranked = ranked[who, place]
                    found.append(np.stack([shoppers[a:b][who], columns[width - 1 - ranked % width], ranked // width]))
                else:
                    n = n_links[rows]
                    link = np.arange(n.sum()) + np.repeat(first[rows] - (np.cumsum(n) - n), n)
                    cells, where = np.unique(np.repeat(user[ends[a]:ends[b]], n) * width + linked[link], return_inverse=True)
                    scores = np.bincount(where, weights[link]).astype(np.int64)
                    new = ~np.isin(cells, own)
                    cells, scores = cells[new], scores[new]
                    by = np.lexsort((cells, -scores, cells // width))
                    cells, scores = cells[by], scores[by]
                    who = cells // width
                    keep = np.arange(len(who)) - np.searchsorted(who, who) < most
                    found.append(np.stack([who[keep], columns[cells[keep] % width], scores[keep]]))
        who, product, score = np.concatenate(found, axis=1)
        return pa.table({"user_id": users["user_id"].take(pa.array(who)), "product_id": product, "score": score})
    return best


def recommended_products(order_items: DataFrame, most: int = 5, block_rows: int = BLOCK_ROWS, full_cells: int = FULL_CELLS) -> DataFrame:
    """user_id, rank, product_id, score: each shopper's best products that they haven't bought; ties to the smaller id."""
    ship_package(order_items.sparkSession, fieldstone)
    rows, products = order_items.agg(F.count("*"), F.approx_count_distinct("product_id")).first()
    user_blocks, link_blocks = (max(1, -(-n // block_rows)) for n in (rows, min(rows, products ** 2)))
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    bought = (order_items.groupBy("user_id").agg(F.collect_set("product_id").alias("products"))
              .select(block("user_id", user_blocks).alias("users"), every(link_blocks).alias("others"), "user_id", "products"))
    links = (product_links(order_items).groupBy("product_id", block("linked", link_blocks).alias("others"))
             .agg(F.collect_list("linked").alias("linked"), F.collect_list("links").alias("links"))
             .select(every(user_blocks).alias("users"), "others", "product_id", "linked", "links"))
    scores = (bought.groupBy("users", "others").cogroup(links.groupBy("users", "others"))
              .applyInArrow(_best_in_block(most, full_cells), "user_id bigint, product_id bigint, score bigint"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (scores.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= most)
            .select("user_id", "rank", "product_id", "score"))


def store_recommendations(spark: SparkSession, recommended: DataFrame, table: str = TABLE) -> DataFrame:
    """Store one row per shopper: row_key, and the column family ``recommendations`` as a map from rank to cell."""
    cell = F.struct(F.col("rank").cast("string"), F.encode(F.to_json(F.struct("product_id", "score")), "UTF-8"))
    rows = recommended.groupBy(F.col("user_id").cast("string").alias("row_key")).agg(F.map_from_entries(F.collect_list(cell)).alias("recommendations"))
    return replace_table(spark, rows, table, "wide", order_by=["row_key"])


def stored_recommendations(table: DataFrame) -> DataFrame:
    """The rows of the stored table, one per shopper and rank."""
    cells = table.select(F.col("row_key").cast("bigint").alias("user_id"), F.explode("recommendations").alias("rank", "cell"))
    return cells.select("user_id", F.col("rank").cast("bigint").alias("rank"), F.from_json(F.decode("cell", "UTF-8"), CELL).alias("cell")).select(
        "user_id", "rank", "cell.*")


def personalized_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend up to five products to every shopper and store them as table ``PersonalizedProducts``."""
    return stored_recommendations(store_recommendations(spark, recommended_products(Tables(spark, tables_dir).order_items)))


PERSONALIZED_PRODUCTS_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items
), links AS (
  SELECT a.product_id, b.product_id AS linked, count(*) AS links
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), bought AS (
  SELECT DISTINCT user_id, product_id FROM order_items
), scores AS (
  SELECT u.user_id, l.linked AS product_id, CAST(sum(l.links) AS BIGINT) AS score
  FROM bought u JOIN links l USING (product_id) GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM scores ANTI JOIN bought USING (user_id, product_id)
QUALIFY rank <= 5
"""
