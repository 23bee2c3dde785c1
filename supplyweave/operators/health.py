"""Entity health: one score, band and main reason per product, supplier, store and warehouse.

Signals arrive through left joins, so an entity with no rows of a signal
keeps nulls (never 0); a conditional count over existing rows is 0 when
nothing matches.  The same column means different things per entity type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.functions.columns import ladder, sum_if
from supplyweave.operators.inventory import gold_stamp
from supplyweave.operators.replenishment import HIGH_IMPACT

HEALTH_COLUMNS = [
    "entity_type", "entity_id", "entity_name", "entity_category", "related_entity_id", "is_active",
    "total_stock_on_hand", "total_available_stock", "high_stockout_location_count",
    "medium_stockout_location_count", "delayed_shipment_count", "high_impact_delay_count", "total_quantity_sold",
    "total_revenue", "demand_band", "health_score", "risk_band", "main_risk_reason", "gold_updated_at",
]


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def _score(*rules: tuple[Column, int, str], default: tuple[int, str] = (90, "healthy")) -> tuple[Column, Column]:
    score = ladder(*[(c, s) for c, s, _ in rules], otherwise=default[0]).cast("int")
    reason = ladder(*[(c, r) for c, _, r in rules], otherwise=default[1])
    return score, reason


def _band(score: Column, high_below: int, medium_below: int) -> Column:
    return ladder((score < high_below, "high"), (score < medium_below, "medium"), otherwise="low")


def product_health(
    products: DataFrame,
    position: DataFrame,
    stockout: DataFrame,
    delays: DataFrame,
    demand: DataFrame,
    as_of: Column | None = None,
) -> DataFrame:
    stock = position.groupBy("product_id").agg(
        F.sum("stock_on_hand_after").cast("bigint").alias("total_stock_on_hand"),
        F.sum("available_stock").cast("bigint").alias("total_available_stock"),
    )
    risk = stockout.groupBy("product_id").agg(
        sum_if(F.col("stockout_risk_band") == "high").alias("high_stockout_location_count"),
        sum_if(F.col("stockout_risk_band") == "medium").alias("medium_stockout_location_count"),
    )
    delay = delays.groupBy("product_id").agg(
        sum_if(F.col("is_delayed")).alias("delayed_shipment_count"),
        sum_if(F.col("impact_band").isin(*HIGH_IMPACT)).alias("high_impact_delay_count"),
    )
    dem = demand.select("product_id", "total_quantity_sold", "total_revenue", "demand_band")
    joined = (
        products.join(stock, "product_id", "left")
        .join(risk, "product_id", "left")
        .join(delay, "product_id", "left")
        .join(dem, "product_id", "left")
    )
    score, reason = _score(
        (F.col("high_stockout_location_count") > 0, 40, "stockout_risk"),
        (F.col("high_impact_delay_count") > 0, 50, "shipment_delay"),
        (F.col("medium_stockout_location_count") > 0, 70, "reorder_risk"),
    )
    return joined.select(
        F.lit("product").alias("entity_type"),
        F.col("product_id").alias("entity_id"),
        F.col("product_name").alias("entity_name"),
        F.col("category").alias("entity_category"),
        F.col("supplier_id").alias("related_entity_id"),
        F.col("active_flag").alias("is_active"),
        "total_stock_on_hand", "total_available_stock", "high_stockout_location_count",
        "medium_stockout_location_count", "delayed_shipment_count", "high_impact_delay_count",
        "total_quantity_sold", "total_revenue", "demand_band",
        score.alias("health_score"),
        _band(score, 50, 75).alias("risk_band"),
        reason.alias("main_risk_reason"),
        gold_stamp(as_of),
    )


def supplier_health(
    suppliers: DataFrame, risk: DataFrame, delays: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Delays are charged to the product's supplier, even on warehouse-to-store legs."""
    delay = delays.groupBy("supplier_id").agg(
        sum_if(F.col("is_delayed")).alias("delayed_shipment_count"),
        sum_if(F.col("impact_band").isin(*HIGH_IMPACT)).alias("high_impact_delay_count"),
    )
    rsk = risk.select(
        "supplier_id", "total_revenue", F.col("risk_band").alias("__band"), F.col("primary_risk_reason").alias("__reason")
    )
    joined = suppliers.join(rsk, "supplier_id", "left").join(delay, "supplier_id", "left")
    band = F.col("__band")
    score = ladder((band == "high", 35), (band == "medium", 65), otherwise=90).cast("int")
    return joined.select(
        F.lit("supplier").alias("entity_type"),
        F.col("supplier_id").alias("entity_id"),
        F.col("supplier_name").alias("entity_name"),
        F.col("supplier_type").alias("entity_category"),
        _null("string").alias("related_entity_id"),
        F.lit(True).alias("is_active"),
        _null("bigint").alias("total_stock_on_hand"),
        _null("bigint").alias("total_available_stock"),
        _null("bigint").alias("high_stockout_location_count"),
        _null("bigint").alias("medium_stockout_location_count"),
        "delayed_shipment_count", "high_impact_delay_count",
        _null("bigint").alias("total_quantity_sold"),
        "total_revenue",
        _null("string").alias("demand_band"),
        score.alias("health_score"),
        F.coalesce(band, F.lit("low")).alias("risk_band"),
        F.coalesce(F.col("__reason"), F.lit("healthy")).alias("main_risk_reason"),
        gold_stamp(as_of),
    )


def store_health(
    stores: DataFrame, replenishment: DataFrame, as_of: Column | None = None, store_totals_once: bool = False
) -> DataFrame:
    """Store health from its replenishment rows.

    By default the store-level sales totals are summed once per
    replenishment row, which inflates them by the number of stocked
    products; ``store_totals_once=True`` takes them once per store.
    """
    p = F.col("replenishment_priority")
    sales = (
        [F.max("store_total_revenue").alias("total_revenue"),
         F.max("store_total_items_sold").cast("bigint").alias("total_quantity_sold")]
        if store_totals_once
        else [F.sum("store_total_revenue").alias("total_revenue"),
              F.sum("store_total_items_sold").cast("bigint").alias("total_quantity_sold")]
    )
    rep = replenishment.groupBy("store_id").agg(
        F.sum("stock_on_hand_after").cast("bigint").alias("total_stock_on_hand"),
        F.sum("available_stock").cast("bigint").alias("total_available_stock"),
        sum_if(p == "urgent").alias("high_stockout_location_count"),
        sum_if(p == "planned").alias("medium_stockout_location_count"),
        sum_if(p == "monitor_delay").alias("delayed_shipment_count"),
        sum_if(F.col("high_impact_inbound_delay_count") > 0).alias("high_impact_inbound_delay_count"),
        *sales,
    )
    joined = stores.join(rep, "store_id", "left")
    score, reason = _score(
        (F.col("high_stockout_location_count") > 0, 40, "urgent_replenishment_required"),
        (F.col("high_impact_inbound_delay_count") > 0, 55, "inbound_shipment_delay"),
        (F.col("medium_stockout_location_count") > 0, 70, "planned_replenishment_required"),
    )
    return joined.select(
        F.lit("store").alias("entity_type"),
        F.col("store_id").alias("entity_id"),
        F.col("store_name").alias("entity_name"),
        F.col("store_type").alias("entity_category"),
        F.col("warehouse_id").alias("related_entity_id"),
        F.lit(True).alias("is_active"),
        "total_stock_on_hand", "total_available_stock", "high_stockout_location_count",
        "medium_stockout_location_count", "delayed_shipment_count",
        _null("bigint").alias("high_impact_delay_count"),
        "total_quantity_sold", "total_revenue",
        _null("string").alias("demand_band"),
        score.alias("health_score"),
        _band(score, 50, 75).alias("risk_band"),
        reason.alias("main_risk_reason"),
        gold_stamp(as_of),
        "high_impact_inbound_delay_count",
    )


def warehouse_health(warehouses: DataFrame, replenishment: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Warehouse health from the replenishment rows of the stores it serves."""
    p = F.col("replenishment_priority")
    rep = replenishment.groupBy(F.col("serving_warehouse_id").alias("warehouse_id")).agg(
        F.sum("stock_on_hand_after").cast("bigint").alias("total_stock_on_hand"),
        F.sum("available_stock").cast("bigint").alias("total_available_stock"),
        sum_if(p == "urgent").alias("high_stockout_location_count"),
        sum_if(p == "planned").alias("medium_stockout_location_count"),
        sum_if(F.col("high_impact_inbound_delay_count") > 0).alias("delayed_shipment_count"),
        sum_if(F.col("warehouse_action") == "rebalance_or_expedite_from_alternate_warehouse").alias(
            "high_impact_delay_count"
        ),
    )
    joined = warehouses.join(rep, "warehouse_id", "left")
    score, reason = _score(
        (F.col("high_impact_delay_count") > 0, 45, "warehouse_capacity_pressure"),
        (F.col("high_stockout_location_count") > 0, 55, "served_store_urgent_replenishment"),
        (F.col("medium_stockout_location_count") > 0, 75, "served_store_planned_replenishment"),
    )
    return joined.select(
        F.lit("warehouse").alias("entity_type"),
        F.col("warehouse_id").alias("entity_id"),
        F.col("warehouse_name").alias("entity_name"),
        F.col("utilization_band").alias("entity_category"),
        _null("string").alias("related_entity_id"),
        F.lit(True).alias("is_active"),
        "total_stock_on_hand", "total_available_stock", "high_stockout_location_count",
        "medium_stockout_location_count", "delayed_shipment_count", "high_impact_delay_count",
        _null("bigint").alias("total_quantity_sold"),
        _null("double").alias("total_revenue"),
        _null("string").alias("demand_band"),
        score.alias("health_score"),
        _band(score, 60, 80).alias("risk_band"),
        reason.alias("main_risk_reason"),
        gold_stamp(as_of),
    )


def entity_health(product: DataFrame, supplier: DataFrame, store: DataFrame, warehouse: DataFrame) -> DataFrame:
    """The four health tables in one; ``high_impact_inbound_delay_count`` is set on store rows only."""
    out = product
    for part in (supplier, store, warehouse):
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*HEALTH_COLUMNS, "high_impact_inbound_delay_count")


def health_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Entities whose risk band differs between two states of entity health, with score and reason of both."""
    def state(health: DataFrame, name: str) -> DataFrame:
        return health.select(
            "entity_type", "entity_id", F.col("risk_band").alias(f"{name}_band"),
            F.col("health_score").alias(f"{name}_score"), F.col("main_risk_reason").alias(f"{name}_reason"),
        )

    both = state(previous, "previous").join(state(current, "current"), ["entity_type", "entity_id"])
    return both.filter(~F.col("previous_band").eqNullSafe(F.col("current_band"))).select(
        "entity_type", "entity_id", "previous_band", "current_band", "previous_score", "current_score",
        "previous_reason", "current_reason",
    )
