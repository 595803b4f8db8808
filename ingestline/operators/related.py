"""Products that the same users deal with, as recommendations for product pages.

Products are dealt into blocks, and a user's products are gathered block by block.  Two blocks are then compared
through these lists in one table of counts, so a user with very many products sends some long lists, never all pairs
of products.  Users with the same lists are counted together before they are shuffled, which takes the weight off blocks
with products that nearly everybody knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

MOST_RELATED = 10
LEAST_SHARED = 2
#: A table of counts has about this many rows and columns at most.
BLOCK_PRODUCTS = 1000
#: Few products still make enough pairs of blocks to keep many tasks busy.
LEAST_BLOCKS = 32
#: A list holds one number for each product: its slot, and in this many lower bits how many users it has.
USER_BITS = 40
PARTNERS = "block int, slot int, related_block int, related_slot int, shared_users long, similarity double"


def _lists(column: pa.ListArray, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All slots of a column of lists and where each list begins; notes how many users each slot has."""
    products = column.flatten().to_numpy()
    slots = products >> USER_BITS
    users[slots] = products & ((1 << USER_BITS) - 1)
    begins = column.offsets.to_numpy()
    return slots, begins - begins[0]


def _best_partners(width: int, most: int, least: int):
    def best(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = (part.as_py() for part in key)
        shared, users = np.zeros((width, width), np.int64), np.zeros((2, width), np.int64)
        for batch in batches:
            left, left_at = _lists(batch.column("left"), users[0])
            right, right_at = _lists(batch.column("right"), users[1])
            for i, times in enumerate(batch.column("times").to_pylist()):
                shared[left[left_at[i] : left_at[i + 1], None], right[right_at[i] : right_at[i + 1]]] += times

        sides = [(one, two, shared, users[0], users[1])]
        if one == two:
            np.fill_diagonal(shared, 0)
        else:
            sides.append((two, one, shared.T, users[1], users[0]))
        for block, related_block, counts, mine, theirs in sides:
            slot, related = np.nonzero(counts >= least)
            both = counts[slot, related]
            similarity = both / (mine[slot] + theirs[related] - both)
            order = np.lexsort((related, -both, -similarity, slot))  # slots of a block are in the order of their ids
            first = np.searchsorted(slot, slot)  # sorted by slot before and after
            top = order[np.arange(len(order)) - first < most]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(top), block, np.int32)), pa.array(slot[top].astype(np.int32)),
                 pa.array(np.full(len(top), related_block, np.int32)), pa.array(related[top].astype(np.int32)),
                 pa.array(both[top]), pa.array(similarity[top])],
                names=["block", "slot", "related_block", "related_slot", "shared_users", "similarity"])

    return best


def product_lists(dealings: DataFrame, products: DataFrame) -> DataFrame:
    """Each user's products by block, in the order of their slots.

    A user of very many products has each list in a pair with every other, all in one task, so a product takes eight bytes and no more.
    """
    packed = F.shiftleft(F.col("slot").cast("long"), USER_BITS) + F.col("users")
    return (dealings.join(products, "product_id").repartition("user_id").groupBy("user_id", "block")
            .agg(F.sort_array(F.collect_list(packed)).alias("products")))


def related_products(events: DataFrame, folder: str, *, most: int = MOST_RELATED, least_shared: int = LEAST_SHARED,
                     block_products: int = BLOCK_PRODUCTS, least_blocks: int = LEAST_BLOCKS) -> DataFrame:
    """For each product up to ``most`` others that at least ``least_shared`` (one or more) of its users deal with too.

    ``events`` has ``user_id`` and ``product_id``; rows without either play no part, and repeated rows change nothing.
    ``similarity`` is the number of users of both products by the number of users of either.  The most similar product
    has position 1; of equally similar ones, that with more shared users, then that with the smaller id comes first.
    ``folder`` is a new folder on shared storage for what is kept between the steps.
    """
    spark = events.sparkSession
    events.select("user_id", "product_id").dropna().distinct().write.parquet(f"{folder}/dealings")
    dealings = spark.read.parquet(f"{folder}/dealings")
    products = dealings.groupBy("product_id").agg(F.count("*").alias("users"))
    blocks = max(least_blocks, -(-products.count() // block_products))
    of_block = Window.partitionBy("block").orderBy("product_id")
    (products.withColumn("block", F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int"))
     .withColumn("slot", F.row_number().over(of_block) - 1).write.parquet(f"{folder}/products"))
    products = spark.read.parquet(f"{folder}/products")
    width = (products.agg(F.max("slot")).first()[0] or 0) + 1

    # Dealt by user once, for the lists and for their pairs.
    lists = product_lists(dealings, products)
    left = lists.select("user_id", F.col("block").alias("one"), F.col("products").alias("left"))
    right = lists.select("user_id", F.col("block").alias("two"), F.col("products").alias("right"))
    pairs = (left.join(right, "user_id").where("one < two or (one = two and size(left) > 1)")
             .groupBy("one", "two", "left", "right").agg(F.count("*").alias("times")))
    partners = pairs.groupBy("one", "two").applyInArrow(_best_partners(width, most, least_shared), PARTNERS)

    names = products.select("block", "slot", "product_id")
    related = products.select(F.col("block").alias("related_block"), F.col("slot").alias("related_slot"), F.col("product_id").alias("related_product_id"))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("shared_users"), "related_product_id")
    ranked = (partners.join(names, ["block", "slot"]).join(related, ["related_block", "related_slot"])
              .withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= most))
    return ranked.select("product_id", "position", "related_product_id", "shared_users", "similarity")
