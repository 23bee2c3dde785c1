"""Store replenishment: priority and serving-warehouse action per store and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.functions.columns import ladder
from supplyweave.operators.inventory import gold_stamp

HIGH_IMPACT = ("critical", "high")


def store_sales_totals(store_sales: DataFrame) -> DataFrame:
    """Store sales summed over channels."""
    return store_sales.groupBy("store_id").agg(
        F.sum("total_revenue").alias("store_total_revenue"),
        F.sum("total_items_sold").cast("bigint").alias("store_total_items_sold"),
        F.sum("order_count").cast("bigint").alias("store_order_count"),
        F.max("latest_order_timestamp").alias("store_latest_order_timestamp"),
    )


def inbound_delays(delays: DataFrame) -> DataFrame:
    """Store-bound shipment counts per destination store and product."""
    return (
        delays.filter(F.col("destination_type") == "store")
        .groupBy(F.col("destination_id").alias("store_id"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("inbound_shipment_count"),
            F.count_if(F.col("is_delayed")).alias("delayed_inbound_shipment_count"),
            F.count_if(F.col("impact_band").isin(*HIGH_IMPACT)).alias("high_impact_inbound_delay_count"),
            F.max("event_timestamp").alias("latest_inbound_shipment_event_timestamp"),
        )
    )


def store_replenishment(
    position: DataFrame,
    stockout: DataFrame,
    store_sales: DataFrame,
    delays: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
    as_of: Column | None = None,
) -> DataFrame:
    """Replenishment rows for every store stock position.

    Position and stockout rows are joined on store and product, so ``n``
    movements tied at the newest time give ``n x n`` rows.  Stock levels and
    values come from the position side; band, action, gap and flows from the
    stockout side.
    """
    pos = position.filter(F.col("location_type") == "store").select(
        F.col("location_id").alias("store_id"), "product_id", "product_name", "category", "sub_category", "brand",
        "supplier_id", "stock_on_hand_after", "reserved_stock_after", "available_stock", "reorder_point",
        "safety_stock", "inventory_status", "inventory_value_at_cost", "inventory_value_at_retail",
        "latest_inventory_event_timestamp",
    )
    risk = stockout.filter(F.col("location_type") == "store").select(
        F.col("location_id").alias("store_id"), "product_id", "stockout_risk_band",
        F.col("recommended_action").alias("stockout_recommended_action"), "replenishment_gap",
        "movement_event_count", "total_outflow_quantity", "total_inflow_quantity", "last_movement_timestamp",
    )
    st = F.broadcast(
        stores.select(
            "store_id", "store_name",
            F.col("country").alias("store_country"), F.col("city").alias("store_city"),
            F.col("region").alias("store_region"), "store_type", "store_size_band",
            F.col("warehouse_id").alias("serving_warehouse_id"),
        )
    )
    wh = F.broadcast(
        warehouses.select(
            F.col("warehouse_id").alias("serving_warehouse_id"),
            F.col("warehouse_name").alias("serving_warehouse_name"),
            F.col("country").alias("warehouse_country"), F.col("city").alias("warehouse_city"),
            F.col("region").alias("warehouse_region"),
            F.col("capacity_units").alias("warehouse_capacity_units"),
            F.col("current_utilization_pct").alias("warehouse_utilization_pct"),
            F.col("utilization_band").alias("warehouse_utilization_band"),
        )
    )
    joined = (
        pos.join(risk, ["store_id", "product_id"], "inner")
        .join(st, "store_id", "left")
        .join(wh, "serving_warehouse_id", "left")
        .join(store_sales_totals(store_sales), "store_id", "left")
        .join(inbound_delays(delays), ["store_id", "product_id"], "left")
    )
    band = F.col("stockout_risk_band")
    priority = ladder(
        (band == "high", "urgent"),
        (band == "medium", "planned"),
        (F.col("high_impact_inbound_delay_count") > 0, "monitor_delay"),
        otherwise="normal",
    )
    with_priority = joined.withColumn("replenishment_priority", priority)
    p = F.col("replenishment_priority")
    action = ladder(
        ((p == "urgent") & (F.col("warehouse_utilization_band") == "high"), "rebalance_or_expedite_from_alternate_warehouse"),
        (p == "urgent", "replenish_from_serving_warehouse"),
        (p == "planned", "schedule_replenishment"),
        (p == "monitor_delay", "track_inbound_shipment"),
        otherwise="no_action",
    )
    return with_priority.select(
        "store_id", "product_id", "store_name", "store_country", "store_city", "store_region", "store_type",
        "store_size_band", "serving_warehouse_id", "serving_warehouse_name", "warehouse_country", "warehouse_city",
        "warehouse_region", "warehouse_capacity_units", "warehouse_utilization_pct", "warehouse_utilization_band",
        "product_name", "category", "sub_category", "brand", "supplier_id", "stock_on_hand_after",
        "reserved_stock_after", "available_stock", "reorder_point", "safety_stock", "inventory_status",
        "inventory_value_at_cost", "inventory_value_at_retail", "latest_inventory_event_timestamp",
        "stockout_risk_band", "stockout_recommended_action", "replenishment_gap", "movement_event_count",
        "total_outflow_quantity", "total_inflow_quantity", "last_movement_timestamp", "store_total_revenue",
        "store_total_items_sold", "store_order_count", "store_latest_order_timestamp", "inbound_shipment_count",
        "delayed_inbound_shipment_count", "high_impact_inbound_delay_count",
        "latest_inbound_shipment_event_timestamp", "replenishment_priority", action.alias("warehouse_action"),
        gold_stamp(as_of),
    )
