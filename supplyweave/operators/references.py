"""Cross-table checks of events against the masters.

Every failed check of every row is listed (not just the first), built as
anti-joins against the distinct master ids and unioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "event_id", "order_item_id", "reason", "offending_id"]


def _ids(master: DataFrame, key: str) -> DataFrame:
    return master.select(F.col(key).alias("__id")).filter(F.col("__id").isNotNull()).distinct()


def _unknown(rows: DataFrame, table: str, column: str, ids: DataFrame, reason: str, when: Column | None = None) -> DataFrame:
    src = rows.filter(when) if when is not None else rows
    item = F.col("order_item_id") if "order_item_id" in rows.columns else F.lit(None).cast("string")
    cand = src.select(
        F.lit(table).alias("table_name"), "event_id", item.alias("order_item_id"), F.lit(reason).alias("reason"),
        F.col(column).alias("__id"),
    ).filter(F.col("__id").isNotNull())
    return cand.join(ids, "__id", "left_anti").select(*VIOLATION_COLUMNS[:-1], F.col("__id").alias("offending_id"))


def event_reference_violations(
    orders: DataFrame,
    order_items: DataFrame,
    movements: DataFrame,
    shipments: DataFrame,
    performance: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per failed check per silver row: unknown customer, store, product,
    typed location, typed shipment endpoint or supplier (exact id match)."""
    sup, prod = _ids(suppliers, "supplier_id"), _ids(products, "product_id")
    wh, st, cust = _ids(warehouses, "warehouse_id"), _ids(stores, "store_id"), _ids(customers, "customer_id")
    parts = [
        _unknown(orders, "orders", "customer_id", cust, "unknown_customer"),
        _unknown(orders, "orders", "store_id", st, "unknown_store"),
        _unknown(order_items, "order_items", "product_id", prod, "unknown_product"),
        _unknown(movements, "inventory_movements", "product_id", prod, "unknown_product"),
        _unknown(movements, "inventory_movements", "location_id", wh, "unknown_location",
                 F.col("location_type") == "warehouse"),
        _unknown(movements, "inventory_movements", "location_id", st, "unknown_location",
                 F.col("location_type") == "store"),
        _unknown(shipments, "shipments", "product_id", prod, "unknown_product"),
        _unknown(shipments, "shipments", "source_id", sup, "unknown_source", F.col("source_type") == "supplier"),
        _unknown(shipments, "shipments", "source_id", wh, "unknown_source", F.col("source_type") == "warehouse"),
        _unknown(shipments, "shipments", "destination_id", wh, "unknown_destination",
                 F.col("destination_type") == "warehouse"),
        _unknown(shipments, "shipments", "destination_id", st, "unknown_destination",
                 F.col("destination_type") == "store"),
        _unknown(performance, "supplier_performance", "supplier_id", sup, "unknown_supplier"),
        _unknown(performance, "supplier_performance", "product_id", prod, "unknown_product"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def supplier_mismatches(performance: DataFrame, products: DataFrame) -> DataFrame:
    """Performance events whose supplier differs from the product's master supplier.

    Events of unknown products are not listed here (they are reference
    violations instead).
    """
    master = products.select("product_id", F.col("supplier_id").alias("master_supplier_id"))
    return (
        performance.join(master, "product_id")
        .filter(~F.col("supplier_id").eqNullSafe(F.col("master_supplier_id")))
        .select(
            "event_id", "performance_id", "product_id", "performance_month",
            F.col("supplier_id").alias("event_supplier_id"), "master_supplier_id",
        )
    )
