"""Stock position views: latest after-state, current position, stockout risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.functions.columns import ladder

LOCATION_KEYS = ["product_id", "location_type", "location_id"]


def gold_stamp(as_of: Column | None) -> Column:
    return (as_of if as_of is not None else F.current_timestamp()).alias("gold_updated_at")


def latest_state(
    movements: DataFrame,
    keys: Sequence[str] = tuple(LOCATION_KEYS),
    ts: str = "event_timestamp",
    ties: str = "all",
) -> DataFrame:
    """Rows at each key's newest non-null ``ts``.

    ``ties="all"`` keeps every row tied at the newest time; ``ties="one"``
    keeps the greatest ``event_id`` among them.  Written as ``rank() == 1``
    so Spark inserts a partial per-partition group limit before the shuffle:
    a hot key ships only its newest rows.
    """
    order = [F.col(ts).desc()]
    if ties == "one":
        order.append(F.col("event_id").desc())
        fn = F.row_number()
    else:
        fn = F.rank()
    w = Window.partitionBy(*keys).orderBy(*order)
    return movements.filter(F.col(ts).isNotNull()).withColumn("__r", fn.over(w)).filter("__r = 1").drop("__r")


def locations(stores: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stores and warehouses as one location dimension keyed by (type, id).

    Both masters are fixed in size (they do not grow with the event volume),
    so this table is safe to broadcast.
    """
    store_rows = stores.select(
        F.lit("store").alias("location_type"),
        F.col("store_id").alias("location_id"),
        F.col("store_name").alias("location_name"),
        F.col("country").alias("location_country"),
        F.col("city").alias("location_city"),
        F.col("region").alias("location_region"),
        F.col("store_type").alias("location_subtype"),
        F.col("warehouse_id").alias("serving_warehouse_id"),
    )
    warehouse_rows = warehouses.select(
        F.lit("warehouse").alias("location_type"),
        F.col("warehouse_id").alias("location_id"),
        F.col("warehouse_name").alias("location_name"),
        F.col("country").alias("location_country"),
        F.col("city").alias("location_city"),
        F.col("region").alias("location_region"),
        F.col("utilization_band").alias("location_subtype"),
        F.lit(None).cast("string").alias("serving_warehouse_id"),
    )
    return store_rows.unionByName(warehouse_rows)


def inventory_position(
    latest: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
    as_of: Column | None = None,
) -> DataFrame:
    """Current stock, value and status per product and location.

    One row per latest movement (ties give several).  The status uses on-hand
    stock, not available stock; a null comparison falls through to
    ``healthy``.
    """
    loc = F.broadcast(locations(stores, warehouses))
    prod = products.select(
        "product_id", "product_name", "category", "sub_category", "brand", "supplier_id", "unit_price",
        "unit_cost", "active_flag",
    )
    on_hand = F.col("stock_on_hand_after")
    joined = latest.join(loc, ["location_type", "location_id"], "left").join(prod, "product_id", "left")
    return joined.select(
        "product_id", "location_type", "location_id", "movement_type", "quantity_change", "stock_on_hand_after",
        "reserved_stock_after", "reorder_point", "safety_stock",
        F.col("event_timestamp").alias("latest_inventory_event_timestamp"),
        "eventhub_enqueued_timestamp", "location_name", "location_country", "location_city", "location_region",
        "location_subtype", "serving_warehouse_id", "product_name", "category", "sub_category", "brand",
        "supplier_id", "unit_price", "unit_cost", "active_flag",
        (on_hand - F.col("reserved_stock_after")).alias("available_stock"),
        (on_hand * F.col("unit_cost")).alias("inventory_value_at_cost"),
        (on_hand * F.col("unit_price")).alias("inventory_value_at_retail"),
        ladder(
            (on_hand <= F.col("safety_stock"), "critical"),
            (on_hand <= F.col("reorder_point"), "reorder"),
            otherwise="healthy",
        ).alias("inventory_status"),
        gold_stamp(as_of),
    )


def movement_flows(movements: DataFrame) -> DataFrame:
    """Full-history flows per product and location (a partial aggregate)."""
    qc = F.col("quantity_change")
    return movements.groupBy(*LOCATION_KEYS).agg(
        F.count(F.lit(1)).alias("movement_event_count"),
        F.sum(F.when(qc < 0, -qc).otherwise(F.lit(0))).cast("bigint").alias("total_outflow_quantity"),
        F.sum(F.when(qc > 0, qc).otherwise(F.lit(0))).cast("bigint").alias("total_inflow_quantity"),
        F.avg(qc).alias("avg_quantity_change"),
        F.max("event_timestamp").alias("last_movement_timestamp"),
    )


def stockout_risk(position: DataFrame, movements: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Stockout band, action, gap and flows per position row."""
    on_hand = F.col("stock_on_hand_after")
    band = ladder(
        (on_hand <= F.col("safety_stock"), "high"),
        (on_hand <= F.col("reorder_point"), "medium"),
        otherwise="low",
    )
    joined = position.join(movement_flows(movements), LOCATION_KEYS, "left")
    banded = joined.withColumn("stockout_risk_band", band)
    return banded.select(
        "product_id", "location_type", "location_id", "product_name", "category", "sub_category", "brand",
        "supplier_id", "location_name", "location_country", "location_city", "location_region",
        "stock_on_hand_after", "reserved_stock_after", "available_stock", "reorder_point", "safety_stock",
        "inventory_status", "movement_event_count", "total_outflow_quantity", "total_inflow_quantity",
        "avg_quantity_change", "last_movement_timestamp", "stockout_risk_band",
        ladder(
            (F.col("stockout_risk_band") == "high", "urgent_replenishment"),
            (F.col("stockout_risk_band") == "medium", "plan_replenishment"),
            otherwise="monitor",
        ).alias("recommended_action"),
        F.when(on_hand < F.col("reorder_point"), F.col("reorder_point") - on_hand)
        .otherwise(F.lit(0))
        .cast("int")
        .alias("replenishment_gap"),
        gold_stamp(as_of),
    )
