"""Master files: the five raw exports and their bronze landing with file lineage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MASTER_SOURCE_SYSTEM = "synthetic_master_data"


@dataclass(frozen=True)
class MasterDataset:
    """One master export: raw file name, bronze table and silver table."""

    dataset: str
    raw_table: str
    bronze_table: str
    silver_table: str
    key: str


MASTERS = {
    m.dataset: m
    for m in (
        MasterDataset("suppliers", "supplier_master", "suppliers_raw", "suppliers", "supplier_id"),
        MasterDataset("products", "product_master", "products_raw", "products", "product_id"),
        MasterDataset("warehouses", "warehouse_master", "warehouses_raw", "warehouses", "warehouse_id"),
        MasterDataset("stores", "store_master", "stores_raw", "stores", "store_id"),
        MasterDataset("customers", "customer_master", "customers_raw", "customers", "customer_id"),
    )
}

LINEAGE_COLUMNS = [
    "_source_file_path", "_source_file_name", "_source_file_size", "_source_file_modification_time",
    "_source_system", "_ingestion_timestamp", "_dataset_name",
]


def land_master(spark: SparkSession, path: str, dataset: str, ingested_at: Column | None = None) -> DataFrame:
    """Parquet scan of one master export, unchanged, plus file lineage columns.

    ``ingested_at`` should be one instant per run (a literal), so every row
    of every dataset in the run carries the same stamp.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(c) for c in df.columns],
        F.col("_metadata.file_path").alias("_source_file_path"),
        F.col("_metadata.file_name").alias("_source_file_name"),
        F.col("_metadata.file_size").alias("_source_file_size"),
        F.col("_metadata.file_modification_time").alias("_source_file_modification_time"),
        F.lit(MASTER_SOURCE_SYSTEM).alias("_source_system"),
        stamp.alias("_ingestion_timestamp"),
        F.lit(dataset).alias("_dataset_name"),
    )
