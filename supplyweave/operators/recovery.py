"""Find events whose first copy was rejected although a later copy is valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyweave.operators import events as ev


def recoverable(parsed: DataFrame, spec: ev.EventSpec) -> DataFrame:
    """One row per event (or order line) that its first copy keeps out of silver and a later copy could bring in.

    Columns: ``failed_rules`` of the first copy, the broker positions of both
    copies, and ``recovered``, the silver columns of the earliest valid copy.
    An exact repeat of the first copy breaks the same rules, so it changes nothing.
    """
    arrival, rows = ev.ARRIVAL, parsed
    if spec.table == "order_items":
        arrival, rows = [*ev.ARRIVAL, "item_position"], ev.explode_items(parsed)
    judged = rows.filter("event_id IS NOT NULL").select(
        *spec.keys, F.struct(*arrival).alias("arrival"), ev.failed_rules(spec).alias("failed_rules"),
        F.struct(*spec.columns).alias("recovered"),
    )
    valid = F.size("failed_rules") == 0
    copies = judged.groupBy(*spec.keys).agg(
        F.min(F.struct("arrival", "failed_rules")).alias("first"),
        F.min(F.when(valid, F.struct("arrival", "recovered"))).alias("retry"),
    )
    return copies.filter((F.size("first.failed_rules") > 0) & F.col("retry").isNotNull()).select(
        *spec.keys, "first.failed_rules",
        F.col("first.arrival.eventhub_partition").alias("rejected_partition"),
        F.col("first.arrival.eventhub_offset").alias("rejected_offset"),
        F.col("retry.arrival.eventhub_partition").alias("recovered_partition"),
        F.col("retry.arrival.eventhub_offset").alias("recovered_offset"),
        "retry.recovered",
    )
