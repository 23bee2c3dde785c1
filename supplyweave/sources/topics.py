"""Event topics: broker records in, bronze event rows out.

A broker record has ``key`` and ``value`` as bytes plus its position
(``topic``, ``partition``, ``offset``) and append time.  Landing keeps every
record, exact repeats included, and parses nothing; parsing is the silver
layer's job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_SYSTEM = "azure_event_hubs"

BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BRONZE_COLUMNS = [
    "event_key", "raw_payload", "eventhub_name", "eventhub_partition", "eventhub_offset",
    "eventhub_enqueued_timestamp", "eventhub_timestamp_type", "_event_type", "_source_system",
    "_ingestion_timestamp",
]


@dataclass(frozen=True)
class Topic:
    """One event stream: its raw table, bronze table and event type."""

    name: str
    raw_table: str
    bronze_table: str
    event_type: str


TOPICS = (
    Topic("orders", "order_events", "orders_events_raw", "order_created"),
    Topic("inventory", "inventory_events", "inventory_events_raw", "inventory_updated"),
    Topic("shipments", "shipment_events", "shipment_events_raw", "shipment_created"),
    Topic("supplier_performance", "performance_events", "supplier_performance_events_raw", "supplier_performance"),
)
TOPIC_BY_NAME = {t.name: t for t in TOPICS}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of exported broker records (one Parquet dataset per topic)."""
    return spark.read.parquet(path)


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of broker records exported as Parquet files."""
    reader = spark.readStream.schema(BROKER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    group: str | None = None,
    auth: dict[str, str] | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to a Kafka-protocol topic as a stream.

    ``auth`` carries the SASL settings (for example ``kafka.security.protocol``,
    ``kafka.sasl.mechanism`` and ``kafka.sasl.jaas.config``); lost broker data
    does not fail the query.  Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    for k, v in (auth or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def land_events(records: DataFrame, event_type: str, ingested_at: Column | None = None) -> DataFrame:
    """Broker records to bronze event rows: bytes decoded as UTF-8, position kept.

    Works unchanged on a batch or a streaming ``DataFrame``.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return records.select(
        F.col("key").cast("string").alias("event_key"),
        F.col("value").cast("string").alias("raw_payload"),
        F.col("topic").alias("eventhub_name"),
        F.col("partition").cast("int").alias("eventhub_partition"),
        F.col("offset").cast("bigint").alias("eventhub_offset"),
        F.col("timestamp").cast("timestamp").alias("eventhub_enqueued_timestamp"),
        F.col("timestampType").cast("int").alias("eventhub_timestamp_type"),
        F.lit(event_type).alias("_event_type"),
        F.lit(SOURCE_SYSTEM).alias("_source_system"),
        stamp.alias("_ingestion_timestamp"),
    )


def read_event_files(spark: SparkSession, path: str, event_type_by_file: dict[str, str] | None = None) -> DataFrame:
    """JSON Lines event exports to bronze-like rows, keeping file and line number.

    Blank and white-space-only lines are skipped; junk lines are kept as they
    are.  Line numbers are 1-based positions in each file.  Lines stay in the task
    that reads them: each split of a file is read from start to end, and a small
    table with the place and length of every split turns a line's place in its
    task into its position in the file.
    """
    return number_lines(spark.read.text(path), event_type_by_file)


def number_lines(lines: DataFrame, event_type_by_file: dict[str, str] | None = None) -> DataFrame:
    """Add file name, 1-based line number and event type to ``spark.read.text`` rows."""
    base = lines.select(
        F.col("value").alias("raw_payload"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    splits = base.groupBy("__path", "__block").agg(F.count(F.lit(1)).alias("__lines"), F.min("__pos").alias("__first"))
    upto = F.sum("__lines").over(Window.partitionBy("__path").orderBy("__block"))
    starts = splits.select("__path", "__block", (upto - F.col("__lines") - F.col("__first") + 1).alias("__shift"))
    numbered = base.join(F.broadcast(starts), ["__path", "__block"]).withColumn("line_number", F.col("__pos") + F.col("__shift"))
    kept = numbered.filter(~F.col("raw_payload").rlike(r"^\s*$"))
    mapping = event_type_by_file or {f"{t.raw_table}.jsonl": t.event_type for t in TOPICS}
    etype = F.lit(None).cast("string")
    for fname, et in mapping.items():
        etype = F.when(F.col("source_file") == fname, et).otherwise(etype)
    return kept.select("source_file", "line_number", "raw_payload", etype.alias("_event_type"))
