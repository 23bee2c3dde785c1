"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, and how much more often than by chance (``lift``).

    An order is an event.  A product in fewer orders than ``min_orders`` cannot
    be in such a pair, so these go first; most products of a long tail never
    form a pair.  Pairs are then listed within each order, which has a bounded
    number of lines, and counted before they are shuffled.
    """
    lines = items.select("event_id", "product_id").distinct()
    sold = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    frequent = lines.join(sold.filter(F.col("orders") >= min_orders).select("product_id"), "product_id", "left_semi")
    baskets = frequent.groupBy("event_id").agg(F.sort_array(F.collect_list("product_id")).alias("products")).filter(F.size("products") > 1)
    firsts = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    shared = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("shared_order_count")).filter(F.col("shared_order_count") >= min_orders)
    everything = items.agg(F.count_distinct("event_id").alias("all_orders"))  # one row
    counted = (
        shared.join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("order_count_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("order_count_b")), "product_b")
        .crossJoin(F.broadcast(everything))
    )
    by_chance = F.col("order_count_a").cast("double") * F.col("order_count_b")
    return counted.select(
        "product_a", "product_b", "shared_order_count", "order_count_a", "order_count_b",
        (F.col("shared_order_count").cast("double") * F.col("all_orders") / by_chance).alias("lift"),
    )
