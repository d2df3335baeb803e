"""Products that the same users buy.

Written out as pairs, baskets are many times larger than the purchases. So the common buyers of products are
added up in memory, for one block of products and one range of users at a time, and only sums leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.kmeans import materialize
from cadence.operators.shared import common_items, holdings, numbered, summed_by_member


def purchases(transactions: DataFrame) -> DataFrame:
    """The distinct ``(user_id, product_id)`` of completed purchases."""
    bought = transactions.where("transaction_type = 'purchase' and status = 'completed'")
    return bought.select("user_id", "product_id").dropna().distinct()


def bought_together(bought: DataFrame, n: int = 10, basket: int = 200) -> DataFrame:
    """For every product the ``n`` others that most of its buyers bought too.

    ``bought`` has one row per user and product. ``n_both`` counts the users who bought both products and
    ``overlap`` divides it by those who bought at least one. Ties go to the greater overlap, then to the smallest
    id. A task compares ``basket`` products with all others; the result is the same for any value.
    """
    bought = materialize(bought, "purchases")
    products, users = numbered(bought, "product_id", "member"), numbered(bought, "user_id", "item")
    members = products.count()
    held = holdings(bought.join(products, "product_id").join(users, "user_id"), "member", "item")
    buyers = materialize(held.groupBy("member").agg(F.sum(F.size("items")).alias("buyers")).join(products, "member"), "product-buyers")

    def most(table):
        out = [np.zeros((3, 0), np.int64)]
        for a, others, both in summed_by_member(table, members):
            if len(both) > n:  # ties are decided by the overlap
                kept = both >= np.partition(both, len(both) - n)[len(both) - n]
                others, both = others[kept], both[kept]
            out.append(np.stack([np.full(len(others), a), others, both.astype(np.int64)]))
        return pa.Table.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], ["a", "b", "n_both"])

    pairs = common_items(held, members, max(basket, 1)).groupBy("block").applyInArrow(most, "a long, b long, n_both long")
    for side in ("a", "b"):
        pairs = pairs.join(buyers.toDF(side, f"buyers_{side}", f"product_{side}"), side)
    pairs = pairs.withColumn("overlap", F.col("n_both") / (F.col("buyers_a") + F.col("buyers_b") - F.col("n_both")))
    order = Window.partitionBy("a").orderBy(F.desc("n_both"), F.desc("overlap"), "b")
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select(F.col("product_a").alias("product_id"), "rank", F.col("product_b").alias("other_product_id"), "n_both", "overlap")
