"""Alerts on stock that has stayed at or below its safety level for too long, kept up to date with the movement stream.

After each batch of movements, the shortages of the products and locations it
names are worked out again from silver and stored as a new state of these.  So a
late movement can start, end or withdraw a shortage, and batches may come in any
order.  Whether a shortage is old enough for an alert is decided when alerts are
read: it needs no further movement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyweave.functions.columns import pick_one
from supplyweave.operators.inventory import LOCATION_KEYS
from supplyweave.streaming.silver import read_silver, start_silver

SHORTAGE = "struct<started_at:timestamp,ended_at:timestamp,lowest_stock:int>"


def find_shortages(movements: DataFrame) -> DataFrame:
    """One row per time that a product was at or below its safety stock at a location, from its first movement there on.

    ``ended_at`` is the next movement that leaves more than the safety stock, or
    null.  Movements are taken by event time, then event id; those without a time are left out.
    """
    in_order = Window.partitionBy(*LOCATION_KEYS).orderBy("event_timestamp", "event_id")
    low = F.col("stock_on_hand_after") <= F.col("safety_stock")
    marked = movements.filter("event_timestamp IS NOT NULL").select(
        *LOCATION_KEYS, "event_id", "event_timestamp", "stock_on_hand_after", low.alias("low")
    )
    recovered = F.when(~F.col("low"), F.col("event_timestamp"))
    spans = marked.select(
        "*",
        F.count(recovered).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("span"),
        F.lead("event_timestamp").over(in_order).alias("next_at"),
    )
    # A span is a movement above the level and the low ones that follow; its last movement comes before the recovery.
    return (
        spans.filter("low").groupBy(*LOCATION_KEYS, "span")
        .agg(F.min("event_timestamp").alias("started_at"), F.max_by("next_at", F.struct("event_timestamp", "event_id")).alias("ended_at"),
             F.min("stock_on_hand_after").alias("lowest_stock"))
        .drop("span")
    )


def track_shortages(batch: DataFrame, batch_id: int, silver_root: str, folder: str, as_of: dt.datetime | None = None) -> None:
    """Store the state of every product and location that a batch touches, also through an event that it replaces."""
    spark = batch.sparkSession
    history = spark.read.parquet(f"{silver_root}/inventory_movements")
    touched = history.join(batch.select("event_id").distinct(), "event_id", "left_semi").select(*LOCATION_KEYS).distinct()
    movements = read_silver(spark, silver_root, "inventory_movements").join(touched, LOCATION_KEYS, "left_semi")
    if as_of is not None:
        movements = movements.filter(F.col("event_timestamp") < F.lit(as_of))
    found = find_shortages(movements).groupBy(*LOCATION_KEYS).agg(
        F.collect_list(F.struct("started_at", "ended_at", "lowest_stock")).cast(f"array<{SHORTAGE}>").alias("shortages")
    )
    touched.join(found, LOCATION_KEYS, "left").write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_tracking(
    bronze: DataFrame, silver_root: str, folder: str, checkpoint_root: str, as_of: dt.datetime | None = None, available_now: bool = True
):
    """Keep silver movements and the shortages in ``folder`` up to date with a stream of bronze movements."""
    return start_silver(
        bronze, "inventory_updated", silver_root, checkpoint_root, lateness=None, available_now=available_now,
        after_batch=lambda batch, batch_id: track_shortages(batch, batch_id, silver_root, folder, as_of),
    )


def shortage_alerts(spark: SparkSession, folder: str, duration: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """Shortages that had lasted at least ``duration`` when they ended, or by ``as_of`` if they have not."""
    states = pick_one(spark.read.parquet(folder), LOCATION_KEYS, [F.col("batch_id")], keep=["shortages"])
    alerted = F.col("started_at") + F.lit(duration)
    return states.select(*LOCATION_KEYS, F.inline("shortages")).select(
        *LOCATION_KEYS, "started_at", alerted.alias("alerted_at"), "ended_at", "lowest_stock"
    ).filter(F.col("alerted_at") <= F.coalesce("ended_at", F.lit(as_of)))
