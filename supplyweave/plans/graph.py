"""Build the supply graph from a :class:`~supplyweave.plans.lake.Lake`, and store or merge it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyweave.operators import graph as gr
from supplyweave.operators import graph_queries as gq
from supplyweave.operators.order_graph import ORDER_TABLE_KEYS, order_edges, order_nodes
from supplyweave.plans.jobs import audit, read_log, write_snapshot
from supplyweave.plans.lake import Lake
from supplyweave.sources.tables import read_if_stored


class LakeGraph(gr.SupplyGraph):
    """The graph of a lake; each frame is planned when it is first asked for."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake

    @cached_property
    def suppliers(self) -> DataFrame:
        return gr.supplier_nodes(self.lake.suppliers, self.lake.supplier_risk_score, self.lake.as_of)

    @cached_property
    def products(self) -> DataFrame:
        lake = self.lake
        return gr.product_nodes(lake.products, lake.product_demand_summary, lake.stockout_risk, lake.as_of)

    @cached_property
    def stores(self) -> DataFrame:
        return gr.store_nodes(self.lake.stores, self.lake.store_sales_summary, self.lake.as_of)

    @cached_property
    def warehouses(self) -> DataFrame:
        return gr.warehouse_nodes(self.lake.warehouses, self.lake.store_replenishment, self.lake.as_of)

    @cached_property
    def customers(self) -> DataFrame:
        return gr.customer_nodes(self.lake.customers, self.lake.customer_order_summary, self.lake.as_of)

    @cached_property
    def shipments(self) -> DataFrame:
        return gr.shipment_nodes(self.lake.shipment_delay_impact, self.lake.as_of)

    @cached_property
    def signals(self) -> DataFrame:
        return gr.risk_signal_nodes(self.lake.entity_health, self.lake.as_of)

    @cached_property
    def supplies(self) -> DataFrame:
        return gr.supplies_edges(self.lake.supplier_product_dependency, self.suppliers, self.products, self.lake.as_of)

    @cached_property
    def serves(self) -> DataFrame:
        return gr.serves_edges(self.lake.store_replenishment, self.warehouses, self.stores, self.lake.as_of)

    @cached_property
    def stocks(self) -> DataFrame:
        return gr.stocks_edges(self.lake.store_replenishment, self.stores, self.products, self.lake.as_of)

    @cached_property
    def moves(self) -> DataFrame:
        return gr.moves_edges(self.shipments, self.products, self.lake.as_of)

    @cached_property
    def endpoints(self) -> DataFrame:
        return gr.shipment_endpoint_edges(self.shipments, self.suppliers, self.warehouses, self.stores, self.lake.as_of)

    @cached_property
    def health(self) -> DataFrame:
        owners = {
            "Product": self.products, "Supplier": self.suppliers, "Store": self.stores,
            "Warehouse": self.warehouses, "Customer": self.customers,
        }
        return gr.health_status_edges(self.signals, owners, self.lake.as_of)

    @cached_property
    def warehouse_stocks(self) -> DataFrame:
        return gr.warehouse_stocks_edges(self.lake.inventory_position, self.warehouses, self.products, self.lake.as_of)


def build_graph(lake: Lake, folder: str | None = None) -> gr.SupplyGraph:
    """Silver and gold views of a lake as node and edge frames.

    Several edge types are made from shipment nodes.  With a ``folder``, these
    are worked out once and written there.
    """
    graph = LakeGraph(lake)
    if folder is not None:
        write_snapshot(graph.shipments, f"{folder}/shipments")
        graph.shipments = lake.spark.read.parquet(f"{folder}/shipments")
    return graph


def read_graph(spark: SparkSession, folder: str) -> gr.SupplyGraph:
    """A stored graph (one Parquet table per node label and edge type)."""
    frames = {name: spark.read.parquet(f"{folder}/{name}") for name in gr.TABLE_KEYS}
    return gr.SupplyGraph(**frames)


def write_graph(graph: gr.SupplyGraph, folder: str) -> dict[str, int]:
    """Write every table of the graph, replacing it; returns rows written per table."""
    counts = {}
    for name, df in graph.tables().items():
        clean = gr.sanitize(df)
        clean.write.mode("overwrite").parquet(f"{folder}/{name}")
        counts[name] = clean.sparkSession.read.parquet(f"{folder}/{name}").count()
    return counts


def merge_tables(
    spark: SparkSession, updates: dict[str, DataFrame], keys: dict[str, list[str]], stored: str | None, target: str
) -> dict[str, DataFrame]:
    """Merge ``updates`` into the tables stored at ``stored``, in the order of ``keys``, and write all to ``target``.

    Writing to a new folder (never the one being read) keeps the merge safe on
    plain files: the caller switches to ``target`` once it is complete.  Stored
    tables without an update are carried over.  The updates of stored tables
    stay in ``<target>_updates``.
    """
    merged = {}
    for name, key in keys.items():
        new = updates.get(name)
        old = None if stored is None else read_if_stored(spark, f"{stored}/{name}")
        if new is None and old is None:
            continue
        if new is None:
            new = old
        else:
            new = gr.sanitize(new)
            if old is not None:
                # The merge reads the updates twice, for their keys and their rows: work them out once.
                write_snapshot(new, f"{target}_updates/{name}")
                new = spark.read.parquet(f"{target}_updates/{name}")
                # Stored tables written before a column existed are padded with typed nulls.
                new = gr.upsert(gr.conform(old, new.schema), new, key)
        new.write.mode("overwrite").parquet(f"{target}/{name}")
        merged[name] = spark.read.parquet(f"{target}/{name}")
    return merged


def merge_graph(spark: SparkSession, updates: gr.SupplyGraph, stored: str | None, target: str) -> gr.SupplyGraph:
    """Merge ``updates`` into the graph stored at ``stored`` and write the result, its order layer included, to ``target``."""
    merged = merge_tables(spark, updates.tables(), gr.TABLE_KEYS | ORDER_TABLE_KEYS, stored, target)
    return gr.SupplyGraph(**{name: merged.get(name) for name in gr.TABLE_KEYS})


def merge_order_layer(lake: Lake, stored: str | None, target: str) -> DataFrame:
    """Add order nodes, then their edges, to the graph stored at ``stored``; return the edges written to ``target``."""
    updates = {
        "orders": order_nodes(lake.orders),
        "order_edges": order_edges(lake.orders, lake.order_items, lake.customers, lake.products),
    }
    return merge_tables(lake.spark, updates, gr.TABLE_KEYS | ORDER_TABLE_KEYS, stored, target)["order_edges"]


def graph_of(spark: SparkSession, root: str) -> gr.SupplyGraph:
    return build_graph(Lake(spark, root))


def counts_report(graph: gr.SupplyGraph) -> DataFrame:
    """Rows per label and per edge type (endpoint edges split by type)."""
    out = None
    for kind, frames in (("node", graph.nodes()), ("edge", graph.edges())):
        for name, df in frames.items():
            row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(kind).alias("kind"), F.lit(name).alias("name"), "row_count"
            )
            out = row if out is None else out.unionByName(row)
    return out


def build_and_merge(lake: Lake, folder: str, stored: str | None = None, fail_on_critical: bool = True) -> DataFrame:
    """Build the graph, merge it into the stored graph (a new version under ``folder``),
    append the readiness report to ``folder/quality_log`` and fail on a critical check.

    Returns rows per label and edge type after the merge.
    """
    merged = merge_graph(lake.spark, build_graph(lake), stored, f"{folder}/graph")
    check_readiness(merged, folder, fail_on_critical)
    return counts_report(merged)


def check_readiness(graph: gr.SupplyGraph, folder: str, fail_on_critical: bool = True) -> DataFrame:
    """Judge a stored graph once, append the report to ``folder/quality_log`` and fail on a critical check."""
    report = gq.readiness(graph)
    audit(report.withColumn("run_id", F.lit(folder.rsplit("/", 1)[-1])), f"{folder}/quality_log", fail_on_critical)
    return read_log(graph.suppliers.sparkSession, f"{folder}/quality_log").select(*report.columns)
