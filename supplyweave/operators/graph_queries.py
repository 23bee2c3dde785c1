"""Questions over the supply graph, each a fixed chain of equi-joins.

Ordering: descending keys put nulls first, then ascending ids give a total
order; ``limit=None`` returns every row.  A top-k is Spark's
``TakeOrderedAndProject`` (a per-partition top-k then a merge), so a limit
never sorts the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.functions.columns import is_severe
from supplyweave.operators.graph import (
    CORE_EDGE_TYPES,
    EDGE_TYPES,
    ENDPOINT_EDGE_TYPES,
    NODE_LABELS,
    SupplyGraph,
)


def _top(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered


def _labelled_counts(frames: dict[str, DataFrame], label_col: str, count_col: str) -> DataFrame:
    out = None
    for name, df in frames.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(F.lit(name).alias(label_col), count_col)
        out = row if out is None else out.unionByName(row)
    return out


def node_counts(g: SupplyGraph) -> DataFrame:
    """Nodes per label; empty labels show 0."""
    nodes = g.nodes()
    return _labelled_counts({label: nodes[label] for label in NODE_LABELS}, "label", "node_count")


def edge_counts(g: SupplyGraph) -> DataFrame:
    """Edges per type; empty types show 0."""
    edges = g.edges()
    return _labelled_counts({t: edges[t] for t in EDGE_TYPES}, "edge_type", "edge_count")


def orphans(g: SupplyGraph) -> DataFrame:
    """Dangling elements, reported and never fatal."""
    frames = {
        "products_without_supplier": g.products.join(g.supplies.select("product_id"), "product_id", "left_anti"),
        "stores_without_warehouse": g.stores.join(g.serves.select("store_id"), "store_id", "left_anti"),
        "shipments_without_product": g.shipments.join(g.moves.select("shipment_id"), "shipment_id", "left_anti"),
        "signals_without_owner": g.signals.join(g.health.select("risk_signal_id"), "risk_signal_id", "left_anti"),
    }
    return _labelled_counts(frames, "orphan_kind", "orphan_count")


def supplier_impact(g: SupplyGraph, limit: int | None = 20) -> DataFrame:
    """SUPPLIES edges where the supplier band or the dependency band is severe, by revenue."""
    sup = g.suppliers.select("supplier_id", "supplier_name", F.col("risk_band").alias("supplier_risk_band"))
    prod = g.products.select("product_id", "product_name", F.col("category").alias("product_category"))
    rows = (
        g.supplies.join(sup, "supplier_id")
        .join(prod, "product_id")
        .filter(is_severe("supplier_risk_band") | is_severe("dependency_risk_band"))
        .select(
            "supplier_id", "supplier_name", "supplier_risk_band", "product_id", "product_name", "product_category",
            "dependency_risk_band", "total_revenue", "primary_risk_reason",
        )
    )
    return _top(rows, [F.col("total_revenue").desc_nulls_first(), F.col("supplier_id"), F.col("product_id")], limit)


def urgent_replenishment(g: SupplyGraph, limit: int | None = 20) -> DataFrame:
    """Warehouse SERVES Store STOCKS Product paths needing urgent replenishment."""
    risky = F.lower("replenishment_priority").isin("urgent", "high") | is_severe("stockout_risk_band")
    stocks = g.stocks.filter(risky).select(
        "store_id", "product_id", "available_stock", "reorder_point", "stockout_risk_band",
        "replenishment_priority", "warehouse_action",
    )
    rows = (
        g.serves.select("warehouse_id", "store_id")
        .join(stocks, "store_id")
        .join(g.warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
        .join(g.stores.select("store_id", "store_name"), "store_id")
        .join(g.products.select("product_id", "product_name"), "product_id")
        .select(
            "warehouse_id", "warehouse_name", "store_id", "store_name", "product_id", "product_name",
            "available_stock", "reorder_point", "stockout_risk_band", "replenishment_priority", "warehouse_action",
        )
    )
    order = [F.col("reorder_point").desc_nulls_first(), F.col("warehouse_id"), F.col("store_id"), F.col("product_id")]
    return _top(rows, order, limit)


def _endpoint(g: SupplyGraph, edge_type: str, label_frame: DataFrame, key: str, name: str, prefix: str) -> DataFrame:
    e = g.endpoints.filter(F.col("edge_type") == edge_type).select("shipment_id", F.col("endpoint_id").alias(key))
    named = e.join(label_frame.select(key, name), key)
    return named.select("shipment_id", F.col(key).alias(f"{prefix}_id"), F.col(name).alias(f"{prefix}_name"))


def delayed_shipments(g: SupplyGraph, limit: int | None = 20, risky_only: bool = False) -> DataFrame:
    """Shipments with product and destination, by delay.

    The destination warehouse shows only for risky shipments (delayed or
    severe impact); with ``risky_only`` the other shipments are absent.
    """
    ship = g.shipments.select("shipment_id", "carrier", "delay_days", "delay_severity", "impact_band", "is_delayed")
    risky = F.coalesce(F.col("is_delayed"), F.lit(False)) | is_severe("impact_band")
    base = (
        g.moves.select("shipment_id", "product_id")
        .join(ship, "shipment_id")
        .join(g.products.select("product_id", "product_name"), "product_id")
        .withColumn("__risky", risky)
    )
    if risky_only:
        base = base.filter("__risky")
    to_store = _endpoint(g, "TO_STORE", g.stores, "store_id", "store_name", "destination_store")
    to_wh = _endpoint(g, "TO_WAREHOUSE", g.warehouses, "warehouse_id", "warehouse_name", "destination_warehouse")
    rows = base.join(to_store, "shipment_id", "left").join(to_wh, "shipment_id", "left").select(
        "shipment_id", "carrier", "delay_days", "delay_severity", "impact_band", "product_id", "product_name",
        "destination_store_id", "destination_store_name",
        F.when(F.col("__risky"), F.col("destination_warehouse_id")).alias("destination_warehouse_id"),
        F.when(F.col("__risky"), F.col("destination_warehouse_name")).alias("destination_warehouse_name"),
    )
    order = [F.col("delay_days").desc_nulls_first(), F.col("shipment_id"), F.col("product_id")]
    return _top(rows, order, limit)


RISK_PATH_COLUMNS = [
    "supplier_id", "supplier_name", "supplier_risk_band", "product_id", "product_name", "product_category",
    "demand_band", "product_stockout_risk_band", "store_id", "store_name", "warehouse_id", "warehouse_name",
    "store_product_stockout_risk_band", "replenishment_priority", "shipment_id", "shipment_impact_band",
]
PATH_ORDER = ["supplier_id", "product_id", "store_id", "warehouse_id"]


def risk_paths(g: SupplyGraph, limit: int | None = 25, risky_only: bool = False) -> DataFrame:
    """Supplier-product-store-warehouse paths, once per shipment of the product (or once with nulls).

    A limited answer never builds the full path x shipment product: any row
    of the first ``limit`` comes from one of the first ``limit`` paths and
    from one of the product's first ``limit`` shipments, so both sides are cut
    to that size before they are joined.  ``limit=None`` returns every path
    row, which is the full product by definition.
    """
    sup = g.suppliers.select("supplier_id", "supplier_name", F.col("risk_band").alias("supplier_risk_band"))
    prod = g.products.select(
        "product_id", "product_name", F.col("category").alias("product_category"), "demand_band",
        F.col("highest_stockout_risk_band").alias("product_stockout_risk_band"),
    )
    stocks = g.stocks.select(
        "store_id", "product_id", F.col("stockout_risk_band").alias("store_product_stockout_risk_band"),
        "replenishment_priority",
    )
    paths = (
        g.supplies.select("supplier_id", "product_id")
        .join(sup, "supplier_id")
        .join(prod, "product_id")
        .join(stocks, "product_id")
        .join(g.stores.select("store_id", "store_name"), "store_id")
        .join(g.serves.select("warehouse_id", "store_id"), "store_id")
        .join(g.warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    )
    path_risky = (
        is_severe("product_stockout_risk_band")
        | is_severe("store_product_stockout_risk_band")
        | is_severe("supplier_risk_band")
        | F.lower(F.coalesce(F.col("replenishment_priority"), F.lit(""))).isin("urgent", "high")
    )
    paths = paths.withColumn("__path_risky", path_risky)
    moves = g.moves.select("shipment_id", "product_id").join(
        g.shipments.select("shipment_id", F.col("impact_band").alias("shipment_impact_band")), "shipment_id"
    ).withColumn("__ship_risky", is_severe("shipment_impact_band"))
    path_order = [F.col(c).asc_nulls_first() for c in PATH_ORDER]
    full_order = path_order + [F.col("shipment_id").asc_nulls_first()]

    def attach(p: DataFrame, m: DataFrame) -> DataFrame:
        # Every path keeps one row with null shipment columns when it has no shipment.
        return p.join(m, "product_id", "left")

    def cut_shipments(m: DataFrame) -> DataFrame:
        if limit is None:
            return m
        w = Window.partitionBy("product_id").orderBy(F.col("shipment_id").asc_nulls_first())
        return m.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= limit).drop("__r")

    def cut_paths(p: DataFrame) -> DataFrame:
        return p.orderBy(*path_order).limit(limit) if limit is not None else p

    if not risky_only:
        rows = attach(cut_paths(paths), cut_shipments(moves))
    else:
        risky_paths = attach(cut_paths(paths.filter("__path_risky")), cut_shipments(moves))
        risky_moves = moves.filter("__ship_risky")
        calm = paths.filter(~F.col("__path_risky")).join(risky_moves.select("product_id").distinct(), "product_id", "left_semi")
        calm_rows = cut_paths(calm).join(cut_shipments(risky_moves), "product_id")
        rows = risky_paths.unionByName(calm_rows)
    return _top(rows.select(*RISK_PATH_COLUMNS), full_order, limit)


def store_delay_impact(g: SupplyGraph, limit: int | None = 20) -> DataFrame:
    """Store-bound shipments of high impact (band as written) with product and store, by delay."""
    ship = g.shipments.filter(F.col("impact_band").isin("high", "critical")).select(
        "shipment_id", "delay_days", "impact_band", "recommended_action"
    )
    to_store = _endpoint(g, "TO_STORE", g.stores, "store_id", "store_name", "store")
    rows = (
        ship.join(to_store, "shipment_id")
        .join(g.moves.select("shipment_id", "product_id"), "shipment_id")
        .join(g.products.select("product_id", "product_name"), "product_id")
        .select(
            "shipment_id", "store_id", "store_name", "product_id", "product_name", "delay_days", "impact_band",
            "recommended_action",
        )
    )
    order = [F.col("delay_days").desc_nulls_first(), F.col("shipment_id"), F.col("store_id"), F.col("product_id")]
    return _top(rows, order, limit)


def health_overview(g: SupplyGraph) -> DataFrame:
    return g.signals.groupBy("entity_type", "risk_band").agg(F.count(F.lit(1)).alias("signal_count"))


def product_risk_context(g: SupplyGraph, product_ids: list[str] | None = None) -> DataFrame:
    """Everything connected to the given products, as (relation, related node, band) rows."""
    prods = g.products.select("product_id")
    if product_ids is not None:
        prods = prods.filter(F.col("product_id").isin(*product_ids))

    def fact(df: DataFrame, relation: str, label: str, rid: str, band: Column) -> DataFrame:
        return df.select(
            "product_id", F.lit(relation).alias("relation"), F.lit(label).alias("related_label"),
            F.col(rid).alias("related_id"), band.cast("string").alias("band"),
        )

    supplied = g.supplies.select("product_id", "supplier_id").join(
        g.suppliers.select("supplier_id", "risk_band"), "supplier_id"
    )
    moved = g.moves.select("product_id", "shipment_id").join(g.shipments.select("shipment_id", "impact_band"), "shipment_id")
    stocked = g.stocks.select("product_id", "store_id", "stockout_risk_band")
    served = (
        stocked.select("product_id", "store_id")
        .join(g.serves.select("warehouse_id", "store_id"), "store_id")
        .join(g.warehouses.select("warehouse_id", "warehouse_utilization_band"), "warehouse_id")
    )
    health = g.health.filter(F.col("owner_label") == "Product").select(
        F.col("owner_id").alias("product_id"), "risk_signal_id"
    ).join(g.signals.select("risk_signal_id", "risk_band"), "risk_signal_id")
    facts = (
        fact(supplied, "supplied_by", "Supplier", "supplier_id", F.col("risk_band"))
        .unionByName(fact(moved, "moved_by", "Shipment", "shipment_id", F.col("impact_band")))
        .unionByName(fact(stocked, "stocked_at", "Store", "store_id", F.col("stockout_risk_band")))
        .unionByName(fact(served, "served_from", "Warehouse", "warehouse_id", F.col("warehouse_utilization_band")))
        .unionByName(fact(health, "health", "RiskSignal", "risk_signal_id", F.col("risk_band")))
    )
    return facts.join(prods, "product_id", "left_semi").distinct()


def exposed_products(g: SupplyGraph) -> DataFrame:
    """High-demand products whose supplier has a high risk band."""
    return (
        g.supplies.select("supplier_id", "product_id")
        .join(g.products.filter(F.col("demand_band") == "high").select("product_id", "product_name", "total_revenue"), "product_id")
        .join(g.suppliers.filter(F.col("risk_band") == "high").select("supplier_id", "supplier_name"), "supplier_id")
        .select("product_id", "product_name", "supplier_id", "supplier_name", "total_revenue")
    )


def delays_on_high_demand(g: SupplyGraph) -> DataFrame:
    """Delayed shipments of high-demand products."""
    return (
        g.moves.select("shipment_id", "product_id")
        .join(g.shipments.filter(F.col("is_delayed")).select("shipment_id", "delay_days", "impact_band"), "shipment_id")
        .join(g.products.filter(F.col("demand_band") == "high").select("product_id", "total_quantity_sold"), "product_id")
        .select("shipment_id", "product_id", "delay_days", "impact_band", "total_quantity_sold")
    )


def _delayed_per_product(g: SupplyGraph) -> DataFrame:
    return (
        g.moves.select("shipment_id", "product_id")
        .join(g.shipments.filter(F.col("is_delayed")).select("shipment_id"), "shipment_id")
        .groupBy("product_id")
        .agg(F.countDistinct("shipment_id").alias("delayed"))
    )


def supplier_delay_reach(g: SupplyGraph) -> DataFrame:
    """Per supplier and store: delayed shipments of the supplier's products the store stocks.

    Delays are counted per product first, so the join fans out only over
    existing STOCKS edges, never over shipment pairs.
    """
    delayed = _delayed_per_product(g)
    return (
        g.supplies.select("supplier_id", "product_id")
        .join(delayed, "product_id")
        .join(g.stocks.select("store_id", "product_id"), "product_id")
        .groupBy("supplier_id", "store_id")
        .agg(
            F.sum("delayed").cast("bigint").alias("delayed_shipment_count"),
            F.countDistinct("product_id").alias("affected_product_count"),
        )
        .filter(F.col("delayed_shipment_count") > 0)
    )


def compound_risk_products(g: SupplyGraph) -> DataFrame:
    """Products with a high stockout band somewhere and a delayed shipment."""
    return (
        g.products.filter(F.col("highest_stockout_risk_band") == "high")
        .select("product_id", "product_name", "high_stockout_location_count")
        .join(_delayed_per_product(g), "product_id")
        .select("product_id", "product_name", "high_stockout_location_count",
                F.col("delayed").cast("bigint").alias("delayed_shipment_count"))
    )


def warehouses_by_store_risk(g: SupplyGraph) -> DataFrame:
    """Warehouses ranked by served stores whose health band is not ``low`` (1 is worst).

    The rank is a window over one row per warehouse, a table that does not
    grow with the event volume.
    """
    store_band = g.health.filter(F.col("owner_label") == "Store").select(
        F.col("owner_id").alias("store_id"), "risk_signal_id"
    ).join(g.signals.select("risk_signal_id", "risk_band"), "risk_signal_id")
    at_risk = store_band.filter(F.col("risk_band") != "low").select("store_id").distinct()
    served = g.serves.select("warehouse_id", "store_id").join(
        at_risk.withColumn("__at_risk", F.lit(True)), "store_id", "left"
    )
    per_wh = served.groupBy("warehouse_id").agg(
        F.countDistinct(F.when(F.col("__at_risk"), F.col("store_id"))).alias("at_risk_store_count"),
        F.countDistinct("store_id").alias("served_store_count"),
    ).join(g.warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    rank = F.dense_rank().over(Window.orderBy(F.col("at_risk_store_count").desc()))
    return per_wh.select(
        "warehouse_id", "warehouse_name", "at_risk_store_count", "served_store_count", rank.cast("int").alias("rank")
    )


def worst_health(g: SupplyGraph, limit: int | None = 20) -> DataFrame:
    rows = g.signals.select("entity_type", "entity_id", "health_score", "risk_band", "risk_reason")
    return _top(rows, [F.col("health_score").asc_nulls_first(), F.col("entity_type"), F.col("entity_id")], limit)


def readiness(g: SupplyGraph) -> DataFrame:
    """Readiness checks in the quality report shape (pipeline layer ``graph``)."""
    nodes, edges = g.nodes(), g.edges()
    checks: list[tuple[str, str, str, DataFrame]] = []
    for label in NODE_LABELS:
        checks.append((f"node_label.{label}", "node_label_not_empty", "critical", nodes[label]))
    for t in CORE_EDGE_TYPES:
        checks.append((f"edge_type.{t}", "edge_type_not_empty", "critical", edges[t]))
    for t in ENDPOINT_EDGE_TYPES:
        checks.append((f"edge_type.{t}", "edge_type_not_empty", "warning", edges[t]))
    out = None
    for name, rtype, sev, df in checks:
        row = df.limit(1).agg(F.count(F.lit(1)).alias("__n")).select(
            F.lit(name).alias("rule_name"), F.lit(rtype).alias("rule_type"), F.lit(sev).alias("severity"),
            F.when(F.col("__n") == 0, 1).otherwise(0).cast("bigint").alias("failed_count"),
            F.lit(1).cast("bigint").alias("total_count"),
        )
        out = row if out is None else out.unionByName(row)
    answers = [supplier_impact(g), urgent_replenishment(g), delayed_shipments(g), risk_paths(g)]
    any_rows = None
    for a in answers:
        n = a.limit(1).agg(F.count(F.lit(1)).alias("__n"))
        any_rows = n if any_rows is None else any_rows.unionByName(n)
    paths = any_rows.agg(F.sum("__n").alias("__n")).select(
        F.lit("paths.any_result").alias("rule_name"), F.lit("path_results_not_empty").alias("rule_type"),
        F.lit("critical").alias("severity"),
        F.when(F.col("__n") == 0, 1).otherwise(0).cast("bigint").alias("failed_count"),
        F.lit(1).cast("bigint").alias("total_count"),
    )
    report = out.unionByName(paths)
    return report.select(
        "rule_name", "rule_type", "severity",
        F.when(F.col("failed_count") == 0, "PASS").otherwise("FAIL").alias("status"),
        "failed_count", "total_count", F.lit("graph").alias("pipeline_layer"),
    )
