"""Named queries: each takes ``(spark, root)`` where ``root`` is a folder of raw
tables (``<table>.parquet``), and returns a lazy ``DataFrame``.

These are the user-facing entry points of the library; each one builds its
chain from the raw tables with :class:`~supplyweave.plans.lake.Lake`, so its
work grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyweave.operators import baskets as _baskets
from supplyweave.operators import contracts as _contracts
from supplyweave.operators import events as ev
from supplyweave.operators import references as _refs
from supplyweave.operators import replay as _replay
from supplyweave.operators import fraud as _fraud
from supplyweave.operators import graph as _gr
from supplyweave.operators import graph_queries as _gq
from supplyweave.operators import health as _health
from supplyweave.operators import history as _history
from supplyweave.operators import planning as _planning
from supplyweave.operators import returns as _returns
from supplyweave.operators import shipments as _shipments
from supplyweave.plans import graph as _graph_plans
from supplyweave.plans import history as _history_plans
from supplyweave.plans import jobs as _jobs
from supplyweave.plans import recovery as _recovery
from supplyweave.plans.graph import graph_of
from supplyweave.plans.lake import Lake
from supplyweave.sources.topics import TOPIC_BY_NAME, TOPICS
from supplyweave.streaming import bronze as _bronze_streams
from supplyweave.streaming import shortages as _shortages


def _silver(table: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return Lake(spark, root).silver(table)

    run.__name__ = f"silver_{table}"
    run.__doc__ = f"Silver ``{table}`` rows: parsed, first arrival per key, drop rules applied."
    return run


# Master cleansing -------------------------------------------------------------
def clean_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Clean supplier master, one row per supplier id."""
    return Lake(spark, root).suppliers


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean product master with margins, one row per product id."""
    return Lake(spark, root).products


def clean_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Clean warehouse master with utilisation band."""
    return Lake(spark, root).warehouses


def clean_stores(spark: SparkSession, root: str) -> DataFrame:
    """Clean store master with size band."""
    return Lake(spark, root).stores


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Clean customer master with loyalty rank."""
    return Lake(spark, root).customers


# Silver events -------------------------------------------------------------------
silver_orders = _silver("orders")
silver_order_items = _silver("order_items")
silver_inventory_movements = _silver("inventory_movements")
silver_shipments = _silver("shipments")
silver_supplier_performance = _silver("supplier_performance")


def recover_rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Store silver in a new run folder, then add events that only a bad first copy kept out; those events."""
    run = _jobs.run_folder(spark, "recovery")
    lake = Lake(spark, root)
    for topic in TOPICS:
        _recovery.store_and_recover(lake.bronze(topic.name), topic.event_type, run)
    return _recovery.recoveries(spark, run)


def master_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store the master records that cleaning rejects in a new run folder; each with the columns at fault."""
    return _recovery.quarantine_masters(Lake(spark, root), _jobs.run_folder(spark, "master-quarantine"))


# Gold views -------------------------------------------------------------------------
def latest_inventory_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest stock after-state per product and location, ties kept."""
    return Lake(spark, root).latest_inventory_state.select(
        "product_id", "location_type", "location_id", "event_id", "event_timestamp", "movement_type",
        "quantity_change", "stock_on_hand_after", "reserved_stock_after", "reorder_point", "safety_stock",
    )


def inventory_position(spark: SparkSession, root: str) -> DataFrame:
    """Current stock, value and status per product and location."""
    return Lake(spark, root).inventory_position


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    """Stockout band, action, gap and full-history flows per position row."""
    return Lake(spark, root).stockout_risk


def supplier_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted supplier risk per supplier with performance events."""
    return Lake(spark, root).supplier_risk_score


def supplier_product_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Each product's exposure to its supplier."""
    return Lake(spark, root).supplier_product_dependency


def shipment_delay_impact(spark: SparkSession, root: str) -> DataFrame:
    """Value, severity, impact and action per shipment event."""
    return Lake(spark, root).shipment_delay_impact


def product_demand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Demand and revenue per sold product."""
    return Lake(spark, root).product_demand_summary


def store_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store and order channel."""
    return Lake(spark, root).store_sales_summary


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spend and value band per customer."""
    return Lake(spark, root).customer_order_summary


def store_replenishment(spark: SparkSession, root: str) -> DataFrame:
    """Replenishment priority and warehouse action per store and product."""
    return Lake(spark, root).store_replenishment


def product_health(spark: SparkSession, root: str) -> DataFrame:
    """Health score per master product."""
    return Lake(spark, root).product_health


def supplier_health(spark: SparkSession, root: str) -> DataFrame:
    """Health score per master supplier."""
    return Lake(spark, root).supplier_health


def store_health(spark: SparkSession, root: str) -> DataFrame:
    """Health score per master store."""
    return Lake(spark, root).store_health


def warehouse_health(spark: SparkSession, root: str) -> DataFrame:
    """Health score per master warehouse."""
    return Lake(spark, root).warehouse_health


def entity_health(spark: SparkSession, root: str) -> DataFrame:
    """Products, suppliers, stores and warehouses in one health table."""
    return Lake(spark, root).entity_health


# Planning ------------------------------------------------------------------------------------
def supplier_disruption_impact(spark: SparkSession, root: str) -> DataFrame:
    """What a failing supplier would hit: products, places, orders, customers, revenue and late shipments."""
    lake = Lake(spark, root)
    return _planning.supplier_disruption_impact(
        lake.suppliers, lake.products, lake.inventory_movements, lake.order_items, lake.shipments
    )


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many units of a product each store in need gets from its warehouse."""
    lake = Lake(spark, root)
    return _planning.stock_transfer_plan(lake.inventory_movements, lake.stores)


def stockout_projection(spark: SparkSession, root: str) -> DataFrame:
    """When each product runs out at each location, and when to order it."""
    lake = Lake(spark, root)
    return _planning.stockout_projection(lake.inventory_movements, lake.products, lake.suppliers)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units each product is expected to sell in the next four weeks."""
    return _planning.demand_forecast(Lake(spark, root).order_items)


def order_fraud_detection(spark: SparkSession, root: str) -> DataFrame:
    """How likely each order is fraud, by the outcomes of closed reviews."""
    lake = Lake(spark, root)
    signals = _fraud.order_signals(lake.orders, lake.order_items, lake.customers)
    return _fraud.score_orders(signals, _fraud.review_outcomes(lake.raw("order_reviews")))


def return_detection(spark: SparkSession, root: str) -> DataFrame:
    """Goods brought back to stores, with the reasons to doubt each return."""
    lake = Lake(spark, root)
    return _returns.check_returns(lake.raw("return_movements"), lake.order_items)


def monthly_supply_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales, returns, late shipments and supplier reliability per month."""
    lake = Lake(spark, root)
    return _planning.monthly_supply_report(
        lake.orders, lake.order_items, lake.inventory_movements, lake.shipments, lake.supplier_performance
    )


def build_master_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of every master record, with the time it was valid, to a new run folder; the versions."""
    return _history_plans.build_master_history(Lake(spark, root), _jobs.run_folder(spark, "master-history"))


def price_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Order lines charged at another price than the list price at the time of the order."""
    lake = Lake(spark, root)
    products = _history.with_validity(_history_plans.master_versions(lake, "products"), "product_id")
    return _history.price_deviations(lake.order_items, products)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share three or more orders, and how much more often than by chance."""
    return _baskets.bought_together(Lake(spark, root).order_items)


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often customers bring each product back, what that costs and why."""
    lake = Lake(spark, root)
    return _returns.product_return_rates(lake.order_items, lake.raw("return_movements"))


def delivery_time_odds(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """The share of shipments that has arrived by each day after dispatch, those on their way included."""
    return _shipments.delivery_time_odds(Lake(spark, root).shipments, as_of)


def health_changes(
    spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Products, suppliers, stores and warehouses that moved to another risk band since a given time.

    Both states are written to a new run folder first, so that no view is computed twice.
    """
    run = _jobs.run_folder(spark, "health-changes")
    now, _ = _jobs.publish_layers(Lake(spark, root), f"{run}/now")
    before = _jobs.publish_earlier(now, since, f"{run}/before")
    return _health.health_changes(before.entity_health, now.entity_health)


# Supply graph ------------------------------------------------------------------------------

def supplier_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Supplier nodes with computed risk."""
    return graph_of(spark, root).suppliers


def product_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Product nodes with demand and stockout summary."""
    return graph_of(spark, root).products


def store_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Store nodes with sales summed over channels."""
    return graph_of(spark, root).stores


def warehouse_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse nodes with utilisation and served stores."""
    return graph_of(spark, root).warehouses


def customer_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Customer nodes with orders, spend and value band."""
    return graph_of(spark, root).customers


def shipment_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Shipment nodes from each shipment's latest event."""
    return graph_of(spark, root).shipments


def risk_signal_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Risk signal nodes, one per entity health row."""
    return graph_of(spark, root).signals


def supplies_edges(spark: SparkSession, root: str) -> DataFrame:
    """Supplier SUPPLIES Product edges."""
    return graph_of(spark, root).supplies


def serves_edges(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse SERVES Store edges."""
    return graph_of(spark, root).serves


def stocks_edges(spark: SparkSession, root: str) -> DataFrame:
    """Store STOCKS Product edges."""
    return graph_of(spark, root).stocks


def moves_edges(spark: SparkSession, root: str) -> DataFrame:
    """Shipment MOVES Product edges."""
    return graph_of(spark, root).moves


def shipment_endpoint_edges(spark: SparkSession, root: str) -> DataFrame:
    """Shipment source and destination edges."""
    return graph_of(spark, root).endpoints


def health_status_edges(spark: SparkSession, root: str) -> DataFrame:
    """Entity HAS_HEALTH_STATUS RiskSignal edges."""
    return graph_of(spark, root).health


def warehouse_stocks_edges(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse STOCKS Product edges."""
    return graph_of(spark, root).warehouse_stocks


def graph_node_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nodes per label."""
    return _gq.node_counts(graph_of(spark, root))


def graph_edge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Edges per type."""
    return _gq.edge_counts(graph_of(spark, root))


def graph_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Dangling graph elements by kind."""
    return _gq.orphans(graph_of(spark, root))


def graph_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key uniqueness per node label."""
    return _gr.key_violations(graph_of(spark, root).nodes())


def supplier_impact(spark: SparkSession, root: str) -> DataFrame:
    """Top severe supplier-product pairs by revenue."""
    return _gq.supplier_impact(graph_of(spark, root))


def urgent_replenishment(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-store-product paths needing urgent replenishment."""
    return _gq.urgent_replenishment(graph_of(spark, root))


def delayed_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments by delay with product and destination."""
    return _gq.delayed_shipments(graph_of(spark, root))


def risk_paths(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end supplier-product-store-warehouse paths with shipments."""
    return _gq.risk_paths(graph_of(spark, root))


def store_delay_impact(spark: SparkSession, root: str) -> DataFrame:
    """Top store-bound high-impact shipments by delay."""
    return _gq.store_delay_impact(graph_of(spark, root))


def health_overview(spark: SparkSession, root: str) -> DataFrame:
    """Health signals by entity type and band."""
    return _gq.health_overview(graph_of(spark, root))


def product_risk_context(spark: SparkSession, root: str) -> DataFrame:
    """Everything connected to each product, as fact rows."""
    return _gq.product_risk_context(graph_of(spark, root))


def exposed_products(spark: SparkSession, root: str) -> DataFrame:
    """High-demand products of high-risk suppliers."""
    return _gq.exposed_products(graph_of(spark, root))


def delays_on_high_demand(spark: SparkSession, root: str) -> DataFrame:
    """Delayed shipments of high-demand products."""
    return _gq.delays_on_high_demand(graph_of(spark, root))


def supplier_delay_reach(spark: SparkSession, root: str) -> DataFrame:
    """Delayed shipments per supplier and stocking store."""
    return _gq.supplier_delay_reach(graph_of(spark, root))


def compound_risk_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with a high stockout band and a delayed shipment."""
    return _gq.compound_risk_products(graph_of(spark, root))


def warehouses_by_store_risk(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses ranked by at-risk served stores."""
    return _gq.warehouses_by_store_risk(graph_of(spark, root))


def worst_health(spark: SparkSession, root: str) -> DataFrame:
    """Entities with the lowest health scores."""
    return _gq.worst_health(graph_of(spark, root))


def graph_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Write the graph in a new run folder and judge whether it is ready for use; the report.

    Raises :class:`~supplyweave.operators.quality.QualityError` if it is not.
    """
    run = _jobs.run_folder(spark, "readiness")
    lake, _ = _jobs.publish_layers(Lake(spark, root), run)
    _graph_plans.write_graph(_graph_plans.build_graph(lake), f"{run}/graph")
    return _graph_plans.check_readiness(_graph_plans.read_graph(spark, f"{run}/graph"), run)


# Contracts, references and quarantine ------------------------------------------------------
def event_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every strict-contract violation of every record of the four topics."""
    lake = Lake(spark, root)
    out = None
    for topic in TOPICS:
        part = _contracts.contract_violations(lake.bronze(topic.name), _contracts.CONTRACTS[topic.event_type])
        out = part if out is None else out.unionByName(part)
    return out


def event_reference_violations(spark: SparkSession, root: str) -> DataFrame:
    """Silver event rows naming master entities that do not exist."""
    lake = Lake(spark, root)
    return _refs.event_reference_violations(
        lake.orders, lake.order_items, lake.inventory_movements, lake.shipments, lake.supplier_performance,
        lake.suppliers, lake.products, lake.warehouses, lake.stores, lake.customers,
    )


def supplier_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Performance events whose supplier is not the product's master supplier."""
    lake = Lake(spark, root)
    return _refs.supplier_mismatches(lake.supplier_performance, lake.products)


def verify_event_exports(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records, contract failures, reference failures, supplier mismatches and a verdict.

    Each measure is a one-row aggregate tagged with its topic; the rows are
    unioned and summed per topic, so no join is needed to line them up.
    """
    lake = Lake(spark, root)
    refs = event_reference_violations(spark, root)
    mism = supplier_mismatches(spark, root)
    tables_of_topic = {
        "orders": ["orders", "order_items"], "inventory": ["inventory_movements"], "shipments": ["shipments"],
        "supplier_performance": ["supplier_performance"],
    }
    measures = ["records", "contract_failures", "reference_failures", "supplier_mismatches"]

    def tagged(df: DataFrame, topic_key: str, measure: str, topic: Column | None = None) -> DataFrame:
        return df.select(
            F.lit(topic_key).alias("__key"),
            (topic if topic is not None else F.lit(None).cast("string")).alias("topic"),
            *[(F.col(measure) if m == measure else F.lit(0)).cast("bigint").alias(m) for m in measures],
        )

    parts = []
    for topic in TOPICS:
        bronze = lake.bronze(topic.name)
        counted = bronze.agg(F.max("eventhub_name").alias("__topic"), F.count(F.lit(1)).alias("records"))
        parts.append(tagged(counted, topic.name, "records", F.col("__topic")))
        contract = _contracts.failing_records(bronze, _contracts.CONTRACTS[topic.event_type])
        parts.append(tagged(contract, topic.name, "contract_failures"))
        reference = (
            refs.filter(F.col("table_name").isin(*tables_of_topic[topic.name])).select("event_id").distinct()
            .agg(F.count(F.lit(1)).alias("reference_failures"))
        )
        parts.append(tagged(reference, topic.name, "reference_failures"))
        if topic.name == "supplier_performance":
            parts.append(tagged(mism.agg(F.count(F.lit(1)).alias("supplier_mismatches")), topic.name, "supplier_mismatches"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    summed = out.groupBy("__key").agg(F.max("topic").alias("topic"), *[F.sum(m).cast("bigint").alias(m) for m in measures])
    return summed.select(
        "topic", *measures,
        ((F.col("contract_failures") == 0) & (F.col("reference_failures") == 0) & (F.col("supplier_mismatches") == 0))
        .alias("passed"),
    )


# Audits ---------------------------------------------------------------------------------------
def bronze_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """40-rule audit of the four bronze event tables (landed from the topics)."""
    lake = Lake(spark, root)
    tables = {t.bronze_table: lake.bronze(t.name) for t in TOPICS}
    return _jobs.bronze_audit(spark, tables)


def master_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """27-rule audit of the five clean masters."""
    return _jobs.master_audit(spark, Lake(spark, root))


def event_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """58-rule audit of the five silver event tables."""
    return _jobs.event_audit(spark, Lake(spark, root))


def gold_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ten gold views in a new run folder and audit them with 90 rules."""
    lake, _ = _jobs.publish_layers(Lake(spark, root), _jobs.run_folder(spark, "gold"))
    return _jobs.gold_audit(spark, _jobs.gold_views(lake))


# Jobs that write layers ---------------------------------------------------------------------
def land_master_files(spark: SparkSession, root: str) -> DataFrame:
    """Land the five master files as bronze tables in a new run folder; rows written per table."""
    return _jobs.land_master_files(spark, root, _jobs.run_folder(spark, "bronze"))


def build_silver_masters(spark: SparkSession, root: str) -> DataFrame:
    """Land, clean and audit the masters in a new run folder; rows written per silver table.

    The audit report is appended to the run's quality log; this entry point
    reports instead of raising (the job function raises by default).
    """
    run = _jobs.run_folder(spark, "masters")
    _jobs.land_master_files(spark, root, f"{run}/bronze")
    return _jobs.build_silver_masters(spark, f"{run}/bronze", f"{run}/silver", f"{run}/quality_log", fail_on_critical=False)


def land_event_streams(spark: SparkSession, root: str) -> DataFrame:
    """Land the four topics with checkpointed streams; the union of the four bronze tables."""
    run = _jobs.run_folder(spark, "landing")
    _bronze_streams.land_event_streams(spark, root, f"{run}/bronze", f"{run}/checkpoints")
    out = None
    for t in TOPICS:
        part = spark.read.parquet(f"{run}/bronze/{t.bronze_table}")
        out = part if out is None else out.unionByName(part)
    return out


def refresh_gold_views(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, then the ten gold views, as snapshots in a new run folder; rows per view."""
    return _jobs.publish_layers(Lake(spark, root), _jobs.run_folder(spark, "gold"))[1]


def scheduled_refresh(spark: SparkSession, root: str, fail_on_critical: bool = True) -> DataFrame:
    """Streams to bronze and silver, gold refresh, then bronze, event and gold audits in a new run folder; their reports.

    Raises :class:`~supplyweave.operators.quality.QualityError` on a critical finding, unless told not to.
    """
    return _jobs.scheduled_refresh(spark, root, _jobs.run_folder(spark, "scheduled"), fail_on_critical=fail_on_critical)


def layer_inventory(spark: SparkSession, root: str, layer: str = "raw") -> DataFrame:
    """Row count of every table of a layer; ``root`` is the folder that holds the layer."""
    return _jobs.layer_inventory(spark, layer, root)


def event_replay_export(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders re-encoded as order_created JSON events."""
    lake = Lake(spark, root)
    return _replay.encode_orders(lake.orders, lake.order_items)


def build_supply_graph(spark: SparkSession, root: str) -> DataFrame:
    """Write silver and gold, build the graph from them in a new run folder and check it; rows per table.

    Raises :class:`~supplyweave.operators.quality.QualityError` if the graph is not ready for use.
    """
    run = _jobs.run_folder(spark, "graph")
    lake, _ = _jobs.publish_layers(Lake(spark, root), run)
    return _graph_plans.build_and_merge(lake, run)


def build_order_graph(spark: SparkSession, root: str) -> DataFrame:
    """Write orders with their customers and products as a graph layer in a new run folder; its edges."""
    return _graph_plans.merge_order_layer(Lake(spark, root), None, _jobs.run_folder(spark, "order-graph"))
