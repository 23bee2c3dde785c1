"""The order layer of the supply graph: customers PLACED orders, and orders CONTAINS products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Merge keys of the stored tables, order nodes before their edges.
ORDER_TABLE_KEYS = {"orders": ["event_id"], "order_edges": ["edge_type", "source_id", "target_id"]}


def order_nodes(orders: DataFrame) -> DataFrame:
    """One node per order event; unrelated orders may share an ``order_id``."""
    return orders.select("event_id", "order_id", "order_status", "order_channel", "currency", "order_total", "event_timestamp")


def order_edges(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Both edge types in one table; an edge exists only if the nodes at both ends do."""
    placed = orders.join(customers, "customer_id", "left_semi").select(
        F.lit("PLACED").alias("edge_type"), F.col("customer_id").alias("source_id"), F.col("event_id").alias("target_id"),
        F.lit(None).cast("bigint").alias("quantity"), F.col("order_total").alias("amount"),
    )
    lines = items.groupBy("event_id", "product_id").agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("amount"))
    lines = lines.join(orders, "event_id", "left_semi").join(products, "product_id", "left_semi")
    contains = lines.select(
        F.lit("CONTAINS").alias("edge_type"), F.col("event_id").alias("source_id"), F.col("product_id").alias("target_id"),
        "quantity", "amount",
    )
    return placed.unionByName(contains).withColumn("amount", F.when(~F.isnan("amount"), F.col("amount")))
