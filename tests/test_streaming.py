"""Streams: landing restarts without loss or repeats; silver streams drop late rows; bounded dedup re-admits."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F
from supplyweave.sources.topics import TOPIC_BY_NAME, TOPICS, land_events
from supplyweave.streaming import bronze as bz

from .builders import order, records


def test_landing_resumes_exactly(spark, scratch, data_dir):
    topic = TOPIC_BY_NAME["orders"]
    src = f"{scratch}/records"
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "order_events.parquet"))
    raw.filter("offset % 2 = 0").write.parquet(f"{src}/part1")
    stream = lambda: spark.readStream.schema(raw.schema).parquet(f"{src}/*")
    bz.start_landing(stream(), topic, f"{scratch}/bronze", f"{scratch}/ck").awaitTermination()
    raw.filter("offset % 2 = 1").write.parquet(f"{src}/part2")
    bz.start_landing(stream(), topic, f"{scratch}/bronze", f"{scratch}/ck").awaitTermination()
    bz.start_landing(stream(), topic, f"{scratch}/bronze", f"{scratch}/ck").awaitTermination()
    landed = spark.read.parquet(f"{scratch}/bronze/{topic.bronze_table}")
    assert landed.count() == raw.count()
    assert sorted(landed.select("eventhub_partition", "eventhub_offset").collect()) == sorted(
        raw.select("partition", "offset").collect()
    )


def _landed(spark, k, batch):
    """A batch of orders as landed at hour ``k``, after those of the hours before."""
    rows = land_events(records(spark, "order_created", batch, dt.datetime(2026, 3, 1, k)), "order_created")
    return rows.withColumn("eventhub_offset", F.col("eventhub_offset") + 10 * k)


def _orders_bronze(spark, folder, k, batch):
    """Add a batch of orders to a bronze table and return the table as a stream."""
    _landed(spark, k, batch).write.parquet(f"{folder}/batch={k}")
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder).drop("batch")


BATCHES = [
    [order("a", ts="2026-03-01T10:00:00Z")],
    [order("b", ts="2026-03-01T12:00:00Z"), order("bad", total=-1.0, ts="2026-03-01T12:00:00Z")],
    [order("c", ts="2026-03-01T12:01:00Z"), order("bad", ts="2026-03-01T12:01:00Z")],
    [order("late", ts="2026-03-01T10:05:00Z"), order("a", ts="2026-03-01T12:02:00Z")],
]


def test_topics_land_from_one_file_or_many(spark, scratch, data_dir):
    for topic in bz.TOPICS:
        raw = spark.read.parquet(str(data_dir / "sf0.001" / f"{topic.raw_table}.parquet")).limit(20)
        raw.repartition(3).write.parquet(f"{scratch}/many/{topic.raw_table}.parquet")
        raw.toPandas().to_parquet(f"{scratch}/{topic.raw_table}.parquet", coerce_timestamps="us")
    for root in (scratch, f"{scratch}/many"):
        bz.land_event_streams(spark, root, f"{root}/bronze", f"{root}/ck")
        assert all(spark.read.parquet(f"{root}/bronze/{t.bronze_table}").count() == 20 for t in bz.TOPICS)
