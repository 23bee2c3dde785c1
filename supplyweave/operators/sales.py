"""Demand and sales views: per product, per store and channel, per customer.

All statuses and currencies count (callers filter first if they want
otherwise).  Order ids are reused by unrelated orders, so joins on
``order_id`` multiply lines, exactly as the views define.  Aggregation runs
before the dimension join, so the master tables join one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.functions.columns import ladder
from supplyweave.operators.inventory import gold_stamp


def product_demand_summary(
    items: DataFrame, orders: DataFrame, products: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Demand and revenue per sold product; unknown products form groups with null attributes."""
    headers = orders.select(
        "order_id", F.col("customer_id").alias("__customer_id"), F.col("store_id").alias("__store_id")
    )
    lines = items.select("product_id", "order_id", "quantity", "unit_price", "discount_pct", "line_total", "event_timestamp")
    per_product = (
        lines.join(headers, "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.countDistinct("__customer_id").alias("customer_count"),
            F.countDistinct("__store_id").alias("store_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
            F.sum("line_total").alias("total_revenue"),
            F.avg("unit_price").alias("avg_sold_unit_price"),
            F.avg("discount_pct").alias("avg_discount_pct"),
            F.max("event_timestamp").alias("latest_order_timestamp"),
        )
    )
    prod = products.select("product_id", "product_name", "category", "sub_category", "brand", "supplier_id", "active_flag")
    qty = F.col("total_quantity_sold")
    return per_product.join(prod, "product_id", "left").select(
        "product_id", "product_name", "category", "sub_category", "brand", "supplier_id", "active_flag",
        "order_count", "customer_count", "store_count", "total_quantity_sold", "total_revenue",
        "avg_sold_unit_price", "avg_discount_pct", "latest_order_timestamp",
        ladder((qty >= 1000, "high"), (qty >= 100, "medium"), otherwise="low").alias("demand_band"),
        gold_stamp(as_of),
    )


def _orders_with_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    lines = items.select(
        "order_id", F.col("product_id").alias("__product_id"), "quantity", "line_total"
    )
    return orders.select(
        "order_id", "customer_id", "store_id", "order_channel", "order_total", "event_timestamp"
    ).join(lines, "order_id", "left")


def store_sales_summary(
    orders: DataFrame, items: DataFrame, stores: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Sales per store and order channel (channel as written, no case folding).

    ``avg_order_value`` is the mean of ``order_total`` over the joined rows,
    so it is weighted by line count.
    """
    per_store = (
        _orders_with_lines(orders, items)
        .groupBy("store_id", "order_channel")
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.countDistinct("customer_id").alias("customer_count"),
            F.countDistinct("__product_id").alias("distinct_product_count"),
            F.sum("quantity").cast("bigint").alias("total_items_sold"),
            F.sum("line_total").alias("total_revenue"),
            F.avg("order_total").alias("avg_order_value"),
            F.max("event_timestamp").alias("latest_order_timestamp"),
        )
    )
    st = F.broadcast(
        stores.select("store_id", "store_name", "country", "city", "region", "store_type", "store_size_band", "warehouse_id")
    )
    rev = F.col("total_revenue")
    return per_store.join(st, "store_id", "left").select(
        "store_id", "order_channel", "store_name", "country", "city", "region", "store_type", "store_size_band",
        "warehouse_id", "order_count", "customer_count", "distinct_product_count", "total_items_sold",
        "total_revenue", "avg_order_value", "latest_order_timestamp",
        ladder((rev >= 500000, "high"), (rev >= 100000, "medium"), otherwise="low").alias("store_performance_band"),
        gold_stamp(as_of),
    )


def customer_order_summary(
    orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Spend per customer with a value band; unknown customers keep null master columns."""
    per_customer = (
        _orders_with_lines(orders, items)
        .groupBy("customer_id")
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.countDistinct("__product_id").alias("distinct_product_count"),
            F.sum("quantity").cast("bigint").alias("total_items_purchased"),
            F.sum("line_total").alias("total_spend"),
            F.avg("order_total").alias("avg_order_value"),
            F.max("event_timestamp").alias("latest_order_timestamp"),
        )
    )
    cust = customers.select(
        "customer_id", "customer_name", "country", "city", "customer_segment", "loyalty_tier", "loyalty_rank"
    )
    spend = F.col("total_spend")
    return per_customer.join(cust, "customer_id", "left").select(
        "customer_id", "customer_name", "country", "city", "customer_segment", "loyalty_tier", "loyalty_rank",
        "order_count", "distinct_product_count", "total_items_purchased", "total_spend", "avg_order_value",
        "latest_order_timestamp",
        ladder((spend >= 10000, "high_value"), (spend >= 1000, "medium_value"), otherwise="low_value").alias(
            "customer_value_band"
        ),
        gold_stamp(as_of),
    )
