"""Continuous landing of the event topics as bronze tables.

Each topic is one streaming query: read broker records (from Kafka with
:func:`~supplyweave.sources.topics.read_topic`, or from exported record
files), decode them with :func:`~supplyweave.sources.topics.land_events`,
and append them to the topic's bronze table.  The checkpoint makes a restart
resume exactly where the last committed batch ended: no record is lost or
written twice.  Triggered runs take all available records and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supplyweave.sources.topics import BROKER_SCHEMA, TOPICS, Topic, land_events


def record_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records exported as Parquet, as a stream; ``path`` is one file or a folder of part files."""
    reader = spark.readStream.schema(BROKER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder. A pattern, here one that matches only the path itself, may also name a file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def start_landing(
    records: DataFrame, topic: Topic, bronze_root: str, checkpoint_root: str, available_now: bool = True
) -> StreamingQuery:
    """Append one topic's records to ``bronze_root/<bronze table>``."""
    bronze = land_events(records, topic.event_type)
    writer = (
        bronze.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/{topic.bronze_table}")
        .queryName(f"land_{topic.bronze_table}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(f"{bronze_root}/{topic.bronze_table}")


def land_event_streams(
    spark: SparkSession, raw_root: str, bronze_root: str, checkpoint_root: str
) -> dict[str, StreamingQuery]:
    """Run the four landing streams once over everything available and wait for them."""
    queries = {}
    for topic in TOPICS:
        records = record_files_stream(spark, f"{raw_root}/{topic.raw_table}.parquet")
        queries[topic.bronze_table] = start_landing(records, topic, bronze_root, checkpoint_root)
    for q in queries.values():
        q.awaitTermination()
    return queries
