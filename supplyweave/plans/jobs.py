"""Jobs that write layers: master landing, silver builds, gold refresh, audits, graph merge.

Every job takes its input and output folders as arguments.  Snapshot writes
replace a table; quality reports are appended to a log that allows new
columns.  Row counts come from ``Observation`` metrics of the write itself,
so no table is scanned twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplyweave.operators import masters as m
from supplyweave.operators import quality as dq
from supplyweave.operators.events import SPECS
from supplyweave.plans.lake import EarlierLake, Lake
from supplyweave.sources.masters import MASTERS, land_master
from supplyweave.sources.tables import read_if_stored, read_table
from supplyweave.sources.topics import TOPICS
from supplyweave.session import lineage_dir
from supplyweave.streaming.bronze import land_event_streams
from supplyweave.streaming.silver import build_silver_events, read_silver

MASTER_LINEAGE = ["_source_file_path", "_source_file_name", "_ingestion_timestamp"]
CLEANERS = {
    "suppliers": m.clean_suppliers,
    "products": m.clean_products,
    "warehouses": m.clean_warehouses,
    "stores": m.clean_stores,
    "customers": m.clean_customers,
}
GOLD_VIEW_TABLES = {
    "inventory_position": "inventory_position",
    "stockout_risk": "stockout_risk",
    "supplier_risk_score": "supplier_risk_score",
    "supplier_product_dependency": "supplier_product_dependency",
    "shipment_delay_impact": "shipment_delay_impact",
    "product_demand_summary": "product_demand_summary",
    "store_sales_summary": "store_sales_summary",
    "customer_order_summary": "customer_order_summary",
    "warehouse_store_replenishment_view": "store_replenishment",
    "entity_health": "entity_health",
}


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the session's shared lineage folder."""
    return f"{lineage_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` (data and schema) and return the rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def append_log(df: DataFrame, path: str) -> None:
    """Append to a log table; readers use ``mergeSchema`` so new columns are allowed."""
    df.write.mode("append").option("mergeSchema", "true").parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table built from per-table metrics (one row per table)."""
    return spark.createDataFrame(rows, schema)


# Masters ---------------------------------------------------------------------------------
def land_master_files(spark: SparkSession, raw_root: str, bronze_root: str, ingested_at: Column | None = None) -> DataFrame:
    """Land the five master files as bronze tables with file lineage; one instant per run."""
    stamp = ingested_at if ingested_at is not None else F.lit(spark.sql("select current_timestamp()").first()[0])
    rows = []
    for name, ds in MASTERS.items():
        df = land_master(spark, f"{raw_root}/{ds.raw_table}.parquet", name, stamp)
        rows.append((name, ds.bronze_table, write_snapshot(df, f"{bronze_root}/{ds.bronze_table}")))
    return counts_frame(spark, rows, "dataset_name string, table_name string, row_count bigint")


def build_silver_masters(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    log_path: str | None = None,
    run_id: str | None = None,
    fail_on_critical: bool = True,
) -> DataFrame:
    """Clean the bronze masters into silver tables, audit them, and fail on critical breaches."""
    rows = []
    for name, ds in MASTERS.items():
        bronze = spark.read.parquet(f"{bronze_root}/{ds.bronze_table}")
        clean = CLEANERS[name](bronze, keep=MASTER_LINEAGE).withColumn("_silver_processed_at", F.current_timestamp())
        rows.append((ds.silver_table, write_snapshot(clean, f"{silver_root}/{ds.silver_table}")))
    tables = {ds.silver_table: spark.read.parquet(f"{silver_root}/{ds.silver_table}") for ds in MASTERS.values()}
    report = dq.run_checks(spark, tables, dq.master_suite(), "silver", run_id or uuid.uuid4().hex)
    audit(report, log_path, fail_on_critical)
    return counts_frame(spark, rows, "table_name string, row_count bigint")


def audit(report: DataFrame, log_path: str | None, fail_on_critical: bool) -> DataFrame:
    """Compute the report once, save it, then judge it; it has one row per rule."""
    saved = report.sparkSession.createDataFrame(report.collect(), report.schema)
    if log_path:
        append_log(saved, log_path)
    if fail_on_critical:
        dq.enforce(saved)
    return saved


# Gold ------------------------------------------------------------------------------------
class SilverLake(Lake):
    """A lake whose silver events are read from the written tables under ``silver_root``.

    Clean masters are read from ``masters_root``; without one they are cleaned
    from the raw exports.
    """

    def __init__(self, spark: SparkSession, raw_root: str, silver_root: str, masters_root: str | None = None):
        super().__init__(spark, raw_root)
        for table in SPECS:
            self.__dict__[table] = read_silver(spark, silver_root, table)
        for table in CLEANERS if masters_root else ():
            self.__dict__[table] = read_table(spark, masters_root, table)


def publish_layers(raw: Lake, folder: str) -> tuple[SilverLake, DataFrame]:
    """Write the silver tables of a lake once, then the gold views from them, under ``folder``.

    Returns a lake that reads the written tables, and the rows per gold view.
    """
    for table in [*CLEANERS, *SPECS]:
        write_snapshot(raw.silver(table), f"{folder}/silver/{table}")
    lake = SilverLake(raw.spark, raw.root, f"{folder}/silver", f"{folder}/silver")
    return lake, refresh_gold_views(lake, f"{folder}/gold")


def publish_earlier(lake: SilverLake, before: dt.datetime, folder: str) -> EarlierLake:
    """Write the gold views of a written lake as it stood ``before`` a time; its silver rows are read where they are."""
    earlier = EarlierLake(lake, before)
    refresh_gold_views(earlier, f"{folder}/gold")
    return earlier


def refresh_gold_views(lake: Lake, gold_root: str) -> DataFrame:
    """Recompute the ten views in dependency order, publishing each as a snapshot.

    Each view is written once and later views read the written snapshot, so
    shared views (position, stockout, supplier risk, delays, replenishment)
    are computed once per refresh and their lineage is cut.
    """
    spark = lake.spark
    stamp = F.lit(spark.sql("select current_timestamp()").first()[0])
    lake.as_of = stamp
    rows = []
    order = [
        "inventory_position", "stockout_risk", "supplier_risk_score", "supplier_product_dependency",
        "shipment_delay_impact", "product_demand_summary", "store_sales_summary", "customer_order_summary",
        "warehouse_store_replenishment_view", "entity_health",
    ]
    for view in order:
        attr = GOLD_VIEW_TABLES[view]
        lake.__dict__.pop(attr, None)
        path = f"{gold_root}/{view}"
        rows.append((view, write_snapshot(getattr(lake, attr), path)))
        lake.__dict__[attr] = spark.read.parquet(path)
    return counts_frame(spark, rows, "view_name string, row_count bigint")


# Audits ------------------------------------------------------------------------------------
def bronze_tables(spark: SparkSession, bronze_root: str) -> dict[str, DataFrame | None]:
    return {t.bronze_table: read_if_stored(spark, f"{bronze_root}/{t.bronze_table}") for t in TOPICS}


def bronze_audit(spark: SparkSession, tables: dict[str, DataFrame | None], run_id: str = "manual") -> DataFrame:
    return dq.run_checks(spark, tables, dq.bronze_suite(), "bronze", run_id)


def master_audit(spark: SparkSession, lake: Lake, run_id: str = "manual") -> DataFrame:
    tables = {"suppliers": lake.suppliers, "products": lake.products, "warehouses": lake.warehouses,
              "stores": lake.stores, "customers": lake.customers}
    return dq.run_checks(spark, tables, dq.master_suite(), "silver", run_id)


def event_audit(spark: SparkSession, lake: Lake, run_id: str = "manual") -> DataFrame:
    tables = {
        "orders": lake.orders, "order_items": lake.order_items, "inventory_movements": lake.inventory_movements,
        "shipments": lake.shipments, "supplier_performance": lake.supplier_performance,
        "suppliers": lake.suppliers, "products": lake.products, "warehouses": lake.warehouses,
        "stores": lake.stores, "customers": lake.customers,
    }
    return dq.run_checks(spark, tables, dq.event_suite(), "silver", run_id)


def gold_audit(spark: SparkSession, views: dict[str, DataFrame | None], run_id: str = "manual") -> DataFrame:
    return dq.run_checks(spark, views, dq.gold_suite(), "gold", run_id)


def gold_views(lake: Lake) -> dict[str, DataFrame]:
    return {view: getattr(lake, attr) for view, attr in GOLD_VIEW_TABLES.items()}


def audit_chain(spark: SparkSession, run: str, lake: Lake, fail_on_critical: bool = True) -> DataFrame:
    """Bronze, silver-event and gold audits in turn, each saved to ``run/quality_log`` before it is judged."""
    run_id = uuid.uuid4().hex
    log = f"{run}/quality_log"
    gold = {view: spark.read.parquet(f"{run}/gold/{view}") for view in GOLD_VIEW_TABLES}
    for make in (
        lambda: bronze_audit(spark, bronze_tables(spark, f"{run}/bronze"), run_id),
        lambda: event_audit(spark, lake, run_id),
        lambda: gold_audit(spark, gold, run_id),
    ):
        audit(make(), log, fail_on_critical)
    return read_log(spark, log).filter(F.col("run_id") == run_id)


def scheduled_refresh(
    spark: SparkSession, raw_root: str, run: str, masters_root: str | None = None, fail_on_critical: bool = True
) -> DataFrame:
    """Bring bronze and silver events up to date, refresh the gold views, then audit all three layers.

    ``run`` holds the layers, the checkpoints and the quality log.  Given again
    for the next run, it makes the streams go on where they stopped.  Clean
    masters are read from ``masters_root``, where the master job keeps them.
    Raises :class:`~supplyweave.operators.quality.QualityError` on a critical
    finding unless ``fail_on_critical`` is off; the report is saved before.
    """
    land_event_streams(spark, raw_root, f"{run}/bronze", f"{run}/checkpoints/bronze")
    build_silver_events(spark, f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints/silver")
    lake = SilverLake(spark, raw_root, f"{run}/silver", masters_root)
    refresh_gold_views(lake, f"{run}/gold")
    return audit_chain(spark, run, lake, fail_on_critical)


RAW_TABLES = [
    "supplier_master", "product_master", "warehouse_master", "store_master", "customer_master",
    "order_events", "inventory_events", "shipment_events", "performance_events",
]


LAYER_TABLES = {
    "bronze": [ds.bronze_table for ds in MASTERS.values()] + [t.bronze_table for t in TOPICS],
    "silver": [ds.silver_table for ds in MASTERS.values()] + list(SPECS),
    "gold": list(GOLD_VIEW_TABLES),
}


def layer_inventory(spark: SparkSession, layer: str, folder: str) -> DataFrame:
    """Rows of every table of the raw, bronze, silver or gold layer stored under ``folder``; missing tables are left out."""
    if layer == "raw":
        paths = {t: f"{folder}/{t}.parquet" for t in RAW_TABLES}
    else:
        paths = {t: f"{folder}/{t}" for t in LAYER_TABLES[layer]}
    out = spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    for name, path in sorted(paths.items()):
        stored = read_if_stored(spark, path)
        if stored is not None:
            count = stored.agg(F.count(F.lit(1)).alias("row_count"))
            out = out.union(count.select(F.lit(layer), F.lit(name), "row_count"))
    return out
