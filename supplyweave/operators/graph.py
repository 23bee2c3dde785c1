"""Supply property graph held as DataFrames: one per node label and edge type.

Node builders start from a clean master (or a gold view), left-join the gold
metrics, drop null keys and keep one row per key.  Edge builders drop null
endpoints, keep only pairs whose two endpoint nodes exist (two
``left_semi`` joins) and keep one row per endpoint pair.  Identity is
(label, id): ids may collide across labels.  Every fixed-length path
question over the graph is a chain of equi-joins (see
:mod:`supplyweave.operators.graph_queries`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyweave.functions.columns import is_severe, ladder, pick_one, utc_text

NODE_LABELS = ("Supplier", "Product", "Store", "Warehouse", "Customer", "Shipment", "RiskSignal")
NODE_KEYS = {
    "Supplier": "supplier_id",
    "Product": "product_id",
    "Store": "store_id",
    "Warehouse": "warehouse_id",
    "Customer": "customer_id",
    "Shipment": "shipment_id",
    "RiskSignal": "risk_signal_id",
}
EDGE_TYPES = (
    "SUPPLIES", "SERVES", "STOCKS", "MOVES", "FROM_SUPPLIER", "FROM_WAREHOUSE", "TO_STORE", "TO_WAREHOUSE",
    "HAS_HEALTH_STATUS",
)
CORE_EDGE_TYPES = ("SUPPLIES", "SERVES", "STOCKS", "MOVES", "HAS_HEALTH_STATUS")
ENDPOINT_EDGE_TYPES = ("FROM_SUPPLIER", "FROM_WAREHOUSE", "TO_STORE", "TO_WAREHOUSE")


def stamp(as_of: Column | None) -> Column:
    return (as_of if as_of is not None else F.current_timestamp()).alias("updated_at")


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


# Input conformance -------------------------------------------------------------------
def conform(df: DataFrame, schema: T.StructType, aliases: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: a missing target column is taken from the
    first alias present (rename or copy), else padded with a typed null.

    Lets callers feed tables whose column names vary (for example ``country``
    versus ``store_country``) into the graph builders in one ``select``.
    """
    aliases = aliases or {}
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        source = f.name if f.name in present else next((a for a in aliases.get(f.name, ()) if a in present), None)
        c = F.col(source).cast(f.dataType) if source else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def sanitize(df: DataFrame) -> DataFrame:
    """Export-safe values: NaN to null, decimals to double, dates and timestamps to ISO text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c)
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.TimestampType):
            c = utc_text(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        out.append(c.alias(f.name))
    return df.select(*out)


def one_per_key(df: DataFrame, keys: Sequence[str], unique: bool = False) -> DataFrame:
    """Drop null keys, then keep the greatest row per key (deterministic, partial aggregate).

    ``unique=True`` states that the input already holds one row per key (a
    clean master left-joined to views that are unique per key), so only the
    null filter is applied and no shuffle is spent on a no-op dedup.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if unique:
        return df.filter(cond)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.filter(cond).distinct()
    order = [F.col(c).cast("string") for c in rest]
    return pick_one(df.filter(cond), list(keys), order, keep=rest).select(*df.columns)


def first_sorted_per_key(df: DataFrame, keys: Sequence[str], props: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``props`` sort first (ascending, nulls last)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    order: list[Column] = []
    for p in props:
        order += [F.col(p).isNull(), F.col(p)]
    rest = [c for c in df.columns if c not in keys]
    return pick_one(df.filter(cond), list(keys), order, keep=rest, greatest=False).select(*df.columns)


# Nodes ----------------------------------------------------------------------------------
def supplier_nodes(suppliers: DataFrame, risk: DataFrame, as_of: Column | None = None) -> DataFrame:
    rsk = risk.select("supplier_id", "risk_band", "computed_supplier_risk_score", "primary_risk_reason")
    df = suppliers.join(rsk, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "country", "region", "supplier_type", "preferred_supplier_flag",
        "risk_band", "computed_supplier_risk_score", "primary_risk_reason", stamp(as_of),
    )
    return one_per_key(df, ["supplier_id"], unique=True)


def _severity(band: Column) -> Column:
    b = F.lower(band)
    return ladder((b.isin("critical", "high"), 3), (b == "medium", 2), (b == "low", 1), otherwise=None).cast("int")


def product_nodes(
    products: DataFrame, demand: DataFrame, stockout: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Product attributes with demand and a stockout summary across locations.

    The sample status and action come from the most severe stockout row,
    ties to the smallest (location type, location id), then the smallest
    status.
    """
    sev = _severity(F.col("stockout_risk_band"))
    summary = stockout.groupBy("product_id").agg(
        F.countDistinct("location_id").alias("stockout_location_count"),
        F.sum(F.when(sev == 3, 1).otherwise(0)).cast("bigint").alias("high_stockout_location_count"),
        F.max(sev).alias("__max_sev"),
        F.min(
            F.struct(
                (-F.coalesce(sev, F.lit(0))).alias("s"),
                F.col("location_type").alias("t"),
                F.col("location_id").alias("i"),
                F.col("inventory_status").alias("st"),
                F.col("recommended_action").alias("a"),
            )
        ).alias("__sample"),
    )
    dem = demand.select("product_id", "demand_band", "total_quantity_sold", "total_revenue")
    m = F.col("__max_sev")
    df = (
        products.join(dem, "product_id", "left")
        .join(summary, "product_id", "left")
        .select(
            "product_id", "product_name", "category", "sub_category", "brand", "supplier_id", "unit_price",
            "unit_cost", "gross_margin", "gross_margin_pct", "active_flag", "demand_band", "total_quantity_sold",
            "total_revenue", "stockout_location_count", "high_stockout_location_count",
            ladder((m == 3, "high"), (m == 2, "medium"), (m == 1, "low"), otherwise=None)
            .cast("string")
            .alias("highest_stockout_risk_band"),
            F.col("__sample.st").alias("sample_inventory_status"),
            F.col("__sample.a").alias("sample_stockout_action"),
            stamp(as_of),
        )
    )
    return one_per_key(df, ["product_id"], unique=True)


def store_nodes(stores: DataFrame, store_sales: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Store attributes with revenue and orders summed over channels."""
    totals = store_sales.groupBy("store_id").agg(
        F.sum("total_revenue").alias("total_revenue"), F.sum("order_count").cast("bigint").alias("order_count")
    )
    df = stores.join(totals, "store_id", "left").select(
        "store_id", "store_name",
        F.col("country").alias("store_country"), F.col("city").alias("store_city"),
        F.col("region").alias("store_region"), "store_type", "store_size_band",
        _null("boolean").alias("active_flag"), "total_revenue", "order_count",
        _null("bigint").alias("total_quantity_sold"), _null("bigint").alias("customer_count"),
        _null("double").alias("customer_total_spend"), stamp(as_of),
    )
    return one_per_key(df, ["store_id"], unique=True)


def warehouse_nodes(warehouses: DataFrame, replenishment: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Warehouse attributes with utilisation and the stores seen served in replenishment rows."""
    served = replenishment.groupBy(F.col("serving_warehouse_id").alias("warehouse_id")).agg(
        F.max("warehouse_utilization_pct").alias("warehouse_utilization_pct"),
        F.max_by("warehouse_utilization_band", "warehouse_utilization_pct").alias("warehouse_utilization_band"),
        F.countDistinct("store_id").alias("served_store_count"),
    )
    df = warehouses.join(served, "warehouse_id", "left").select(
        "warehouse_id", "warehouse_name",
        F.col("country").alias("warehouse_country"), F.col("city").alias("warehouse_city"),
        F.col("region").alias("warehouse_region"), "capacity_units", "warehouse_utilization_pct",
        "warehouse_utilization_band", "served_store_count", _null("boolean").alias("active_flag"), stamp(as_of),
    )
    return one_per_key(df, ["warehouse_id"], unique=True)


def customer_nodes(customers: DataFrame, summary: DataFrame, as_of: Column | None = None) -> DataFrame:
    s = summary.select("customer_id", "order_count", "total_spend", "customer_value_band")
    df = customers.join(s, "customer_id", "left").select(
        "customer_id", "customer_name", "country", "city", "customer_segment", "loyalty_tier", "order_count",
        "total_spend", "customer_value_band", _null("boolean").alias("active_flag"), stamp(as_of),
    )
    return one_per_key(df, ["customer_id"], unique=True)


SHIPMENT_NODE_COLUMNS = [
    "shipment_id", "product_id", "shipment_type", "shipment_status", "carrier", "source_type", "source_id",
    "destination_type", "destination_id", "quantity", "order_id", "is_delayed", "delay_days", "delay_severity",
    "impact_band", "recommended_action", "estimated_shipment_retail_value", "estimated_shipment_cost_value",
    "updated_at",
]


def shipment_nodes(delays: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One node per shipment id from its latest event (null time oldest, ties to the greatest event id)."""
    rest = [c for c in SHIPMENT_NODE_COLUMNS if c not in ("shipment_id", "order_id", "updated_at")]
    latest = pick_one(
        delays.filter(F.col("shipment_id").isNotNull()),
        ["shipment_id"],
        [F.col("event_timestamp"), F.col("event_id")],
        keep=rest,
    )
    return latest.select(
        "shipment_id", "product_id", "shipment_type", "shipment_status", "carrier", "source_type", "source_id",
        "destination_type", "destination_id", "quantity", _null("string").alias("order_id"), "is_delayed",
        "delay_days", "delay_severity", "impact_band", "recommended_action", "estimated_shipment_retail_value",
        "estimated_shipment_cost_value", stamp(as_of),
    )


def risk_signal_nodes(health: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One signal per entity health row, keyed by type and entity id."""
    kind = F.lit("entity_health_risk")
    df = health.filter(F.col("entity_type").isNotNull() & F.col("entity_id").isNotNull()).select(
        F.concat(kind, F.lit("|"), F.lower("entity_type"), F.lit("|"), F.col("entity_id")).alias("risk_signal_id"),
        kind.alias("risk_type"),
        "entity_type", "entity_id", "health_score", "risk_band",
        F.col("main_risk_reason").alias("risk_reason"),
        _null("string").alias("recommended_action"),
        F.lit("entity_health").alias("source_gold_view"),
        stamp(as_of),
    )
    return one_per_key(df, ["risk_signal_id"], unique=True)


# Edges ----------------------------------------------------------------------------------
def _both_ends(df: DataFrame, src: DataFrame, src_key: str, dst: DataFrame, dst_key: str, on: tuple[str, str]) -> DataFrame:
    s, d = on
    kept = df.filter(F.col(s).isNotNull() & F.col(d).isNotNull())
    kept = kept.join(src.select(F.col(src_key).alias(s)).distinct(), s, "left_semi")
    return kept.join(dst.select(F.col(dst_key).alias(d)).distinct(), d, "left_semi")


def supplies_edges(dependency: DataFrame, suppliers: DataFrame, products: DataFrame, as_of: Column | None = None) -> DataFrame:
    df = dependency.select(
        "supplier_id", "product_id", "dependency_risk_band", "total_units_sold", "total_revenue",
        "primary_risk_reason", stamp(as_of),
    )
    df = _both_ends(df, suppliers, "supplier_id", products, "product_id", ("supplier_id", "product_id"))
    return one_per_key(df, ["supplier_id", "product_id"], unique=True)


def serves_edges(replenishment: DataFrame, warehouses: DataFrame, stores: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Warehouse SERVES Store, from stock rows: a store with no stocked product has no edge."""
    df = replenishment.select(
        F.col("serving_warehouse_id").alias("warehouse_id"), "store_id", "warehouse_utilization_pct",
        "warehouse_utilization_band", "store_region",
    ).distinct()
    df = df.select("*", stamp(as_of))
    df = _both_ends(df, warehouses, "warehouse_id", stores, "store_id", ("warehouse_id", "store_id"))
    return one_per_key(df, ["warehouse_id", "store_id"], unique=True)


STOCKS_PROPS = [
    "stock_on_hand_after", "available_stock", "reorder_point", "safety_stock", "inventory_status",
    "stockout_risk_band", "replenishment_priority", "warehouse_action",
]


def stocks_edges(replenishment: DataFrame, stores: DataFrame, products: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Store STOCKS Product; tied movements resolve to the row whose properties sort first."""
    df = replenishment.select("store_id", "product_id", *STOCKS_PROPS, stamp(as_of))
    df = _both_ends(df, stores, "store_id", products, "product_id", ("store_id", "product_id"))
    return first_sorted_per_key(df, ["store_id", "product_id"], STOCKS_PROPS)


WAREHOUSE_STOCKS_PROPS = [
    "stock_on_hand_after", "available_stock", "reorder_point", "safety_stock", "inventory_status",
    "inventory_value_at_cost", "inventory_value_at_retail",
]


def warehouse_stocks_edges(
    position: DataFrame, warehouses: DataFrame, products: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Warehouse STOCKS Product from warehouse stock positions."""
    df = position.filter(F.col("location_type") == "warehouse").select(
        F.col("location_id").alias("warehouse_id"), "product_id", *WAREHOUSE_STOCKS_PROPS, stamp(as_of)
    )
    df = _both_ends(df, warehouses, "warehouse_id", products, "product_id", ("warehouse_id", "product_id"))
    return first_sorted_per_key(df, ["warehouse_id", "product_id"], WAREHOUSE_STOCKS_PROPS)


def moves_edges(shipments: DataFrame, products: DataFrame, as_of: Column | None = None) -> DataFrame:
    df = shipments.select(
        "shipment_id", "product_id", "quantity", "shipment_status", "delay_days", "delay_severity", "impact_band",
        stamp(as_of),
    )
    df = _both_ends(df, shipments, "shipment_id", products, "product_id", ("shipment_id", "product_id"))
    return one_per_key(df, ["shipment_id", "product_id"], unique=True)


def vertices(nodes: dict[str, DataFrame]) -> DataFrame:
    """Uniform (label, id) view of the given node frames."""
    out = None
    for label, df in nodes.items():
        v = df.select(F.lit(label).alias("label"), F.col(NODE_KEYS[label]).alias("id"))
        out = v if out is None else out.unionByName(v)
    return out


def shipment_endpoint_edges(
    shipments: DataFrame, suppliers: DataFrame, warehouses: DataFrame, stores: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """FROM_SUPPLIER / FROM_WAREHOUSE to the source and TO_STORE / TO_WAREHOUSE to the destination."""
    src_t, dst_t = F.lower("source_type"), F.lower("destination_type")
    ends = F.array(
        F.struct(
            ladder((src_t == "supplier", "FROM_SUPPLIER"), (src_t == "warehouse", "FROM_WAREHOUSE"), otherwise=None)
            .cast("string").alias("edge_type"),
            ladder((src_t == "supplier", "Supplier"), (src_t == "warehouse", "Warehouse"), otherwise=None)
            .cast("string").alias("label"),
            F.col("source_id").alias("endpoint_id"),
        ),
        F.struct(
            ladder((dst_t == "store", "TO_STORE"), (dst_t == "warehouse", "TO_WAREHOUSE"), otherwise=None)
            .cast("string").alias("edge_type"),
            ladder((dst_t == "store", "Store"), (dst_t == "warehouse", "Warehouse"), otherwise=None)
            .cast("string").alias("label"),
            F.col("destination_id").alias("endpoint_id"),
        ),
    )
    exploded = shipments.select(
        "shipment_id", "shipment_type", "carrier", "delay_days", "impact_band", F.inline(ends)
    ).filter(F.col("edge_type").isNotNull() & F.col("endpoint_id").isNotNull() & F.col("shipment_id").isNotNull())
    targets = vertices({"Supplier": suppliers, "Warehouse": warehouses, "Store": stores}).withColumnRenamed(
        "id", "endpoint_id"
    )
    # Suppliers grow with the data, so the target set is not forced into a broadcast.
    kept = exploded.join(targets.distinct(), ["label", "endpoint_id"], "left_semi")
    df = kept.select(
        "edge_type", "shipment_id", "endpoint_id", "shipment_type", "carrier", "delay_days", "impact_band", stamp(as_of)
    )
    return one_per_key(df, ["edge_type", "shipment_id", "endpoint_id"], unique=True)


OWNER_LABELS = {"product": "Product", "supplier": "Supplier", "store": "Store", "warehouse": "Warehouse", "customer": "Customer"}


def health_status_edges(signals: DataFrame, owners: dict[str, DataFrame], as_of: Column | None = None) -> DataFrame:
    """Entity HAS_HEALTH_STATUS RiskSignal; the owner must exist among its label's nodes."""
    t = F.lower("entity_type")
    label = ladder(*[(t == k, v) for k, v in OWNER_LABELS.items()], otherwise=None).cast("string")
    df = signals.select(
        label.alias("owner_label"), F.col("entity_id").alias("owner_id"), "risk_signal_id", "health_score",
        "risk_band", "risk_reason", stamp(as_of),
    ).filter(F.col("owner_label").isNotNull() & F.col("owner_id").isNotNull())
    targets = vertices(owners).select(F.col("label").alias("owner_label"), F.col("id").alias("owner_id")).distinct()
    kept = df.join(targets, ["owner_label", "owner_id"], "left_semi")
    return one_per_key(kept, ["owner_label", "owner_id", "risk_signal_id"], unique=True)


# Merge and checks ----------------------------------------------------------------------
def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Idempotent merge: update rows replace stored rows with the same key (nulls
    included); stored rows without an update stay.  Merging the same updates
    again, or an empty update, changes nothing."""
    kept = existing.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def key_violations(nodes: dict[str, DataFrame]) -> DataFrame:
    """Per label: rows, null keys and key values held by more than one row."""
    out = None
    for label in NODE_LABELS:
        if label not in nodes:
            continue
        key = NODE_KEYS[label]
        per_key = nodes[label].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        row = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("node_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
        ).select(F.lit(label).alias("label"), "*")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("violated", (F.col("null_keys") > 0) | (F.col("duplicate_keys") > 0))


@dataclass
class SupplyGraph:
    """The graph: one frame per node label and per edge type."""

    suppliers: DataFrame
    products: DataFrame
    stores: DataFrame
    warehouses: DataFrame
    customers: DataFrame
    shipments: DataFrame
    signals: DataFrame
    supplies: DataFrame
    serves: DataFrame
    stocks: DataFrame
    moves: DataFrame
    endpoints: DataFrame
    health: DataFrame
    warehouse_stocks: DataFrame | None = None

    def nodes(self) -> dict[str, DataFrame]:
        return {
            "Supplier": self.suppliers, "Product": self.products, "Store": self.stores,
            "Warehouse": self.warehouses, "Customer": self.customers, "Shipment": self.shipments,
            "RiskSignal": self.signals,
        }

    def edges(self) -> dict[str, DataFrame]:
        """Edge frames by type; the four endpoint types are split out of ``endpoints``."""
        out = {"SUPPLIES": self.supplies, "SERVES": self.serves, "STOCKS": self.stocks, "MOVES": self.moves}
        for t in ENDPOINT_EDGE_TYPES:
            out[t] = self.endpoints.filter(F.col("edge_type") == t)
        out["HAS_HEALTH_STATUS"] = self.health
        return out

    def tables(self) -> dict[str, DataFrame]:
        """Storable tables by name with their merge keys."""
        return {name: getattr(self, name) for name in TABLE_KEYS if getattr(self, name) is not None}


TABLE_KEYS = {
    "suppliers": ["supplier_id"],
    "products": ["product_id"],
    "stores": ["store_id"],
    "warehouses": ["warehouse_id"],
    "customers": ["customer_id"],
    "shipments": ["shipment_id"],
    "signals": ["risk_signal_id"],
    "supplies": ["supplier_id", "product_id"],
    "serves": ["warehouse_id", "store_id"],
    "stocks": ["store_id", "product_id"],
    "moves": ["shipment_id", "product_id"],
    "endpoints": ["edge_type", "shipment_id", "endpoint_id"],
    "health": ["owner_label", "owner_id", "risk_signal_id"],
    "warehouse_stocks": ["warehouse_id", "product_id"],
}


__all__ = [
    "NODE_LABELS", "EDGE_TYPES", "SupplyGraph", "conform", "sanitize", "upsert", "key_violations", "is_severe",
]
