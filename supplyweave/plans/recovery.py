"""Bring rejected records back: events with a valid later copy, and a quarantine of master records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyweave.operators import events as ev
from supplyweave.operators.masters import TYPED, rejected_rows
from supplyweave.operators.recovery import recoverable
from supplyweave.plans.lake import Lake
from supplyweave.sources.tables import read_if_stored
from supplyweave.streaming.silver import read_silver, stored_rows, write_parsed

#: Recovered rows have a partition of their own in the silver tables; each run replaces it.
RECOVERY_BATCH = -1


def recover_events(bronze: DataFrame, event_type: str, silver_root: str) -> None:
    """Add events with a valid later copy to their silver tables, and mark them as recovered.

    The marks go to ``<silver_root>/recovered/<table>``; :func:`read_quarantine`
    shows them.  Events that silver already holds are left alone.  A second run
    over the same records writes the same rows again, in place of the first.  Run
    it after every update of silver: a batch may bring an even earlier copy.
    """
    recover_parsed(ev.parse_envelope(bronze, ev.SPEC_BY_EVENT_TYPE[event_type].payload), event_type, silver_root)


def store_and_recover(bronze: DataFrame, event_type: str, silver_root: str) -> None:
    """Store all events of a bronze table as the first batch of its silver tables, then recover; they are parsed once."""
    parsed = ev.parse_envelope(bronze, ev.SPEC_BY_EVENT_TYPE[event_type].payload)
    write_parsed(parsed, event_type, silver_root, 0, then=lambda: recover_parsed(parsed, event_type, silver_root))


def recover_parsed(parsed: DataFrame, event_type: str, silver_root: str) -> None:
    """:func:`recover_events` for events that are parsed already."""
    spark = parsed.sparkSession
    for table in ev.TABLES_BY_EVENT_TYPE[event_type]:
        spec = ev.SPECS[table]
        stored = stored_rows(spark, silver_root, table, spec.keys).filter(F.col("batch_id") != RECOVERY_BATCH)
        found = recoverable(parsed, spec).join(stored, spec.keys, "left_anti").persist()
        rows = ev.finish(found.select("recovered.*"), spec)
        rows.write.mode("overwrite").parquet(f"{silver_root}/{table}/batch_id={RECOVERY_BATCH}")
        found.drop("recovered").write.mode("overwrite").parquet(f"{silver_root}/recovered/{table}")
        found.unpersist()


def recoveries(spark: SparkSession, silver_root: str) -> DataFrame:
    """All recovered events: the rules their first copy broke and where both copies stand in the topic."""
    parts = []
    for table in ev.SPECS:
        item = F.col("order_item_id") if table == "order_items" else F.lit(None).cast("string")
        parts.append(spark.read.parquet(f"{silver_root}/recovered/{table}").select(
            F.lit(table).alias("table_name"), "event_id", item.alias("order_item_id"), "failed_rules",
            "rejected_partition", "rejected_offset", "recovered_partition", "recovered_offset",
        ))
    return reduce(DataFrame.union, parts)


def read_quarantine(spark: SparkSession, silver_root: str, table: str) -> DataFrame:
    """The rejected rows of a silver table; ``recovered`` tells whether a later copy has replaced them."""
    rejected = read_silver(spark, silver_root, f"quarantine/{table}")
    marks = read_if_stored(spark, f"{silver_root}/recovered/{table}")
    if marks is None:
        return rejected.withColumn("recovered", F.lit(False))
    keys = ev.SPECS[table].keys
    marked = rejected.join(marks.select(*keys, F.lit(True).alias("recovered")), keys, "left")
    return marked.withColumn("recovered", F.coalesce("recovered", F.lit(False)))


def quarantine_masters(lake: Lake, folder: str) -> DataFrame:
    """Write the master records that cleaning rejects to ``<folder>/<master>``, with all their columns; list them."""
    parts = []
    for master in TYPED:
        path = f"{folder}/{master}"
        rejected_rows(lake.raw_master(master), master).write.mode("overwrite").parquet(path)
        parts.append(lake.spark.read.parquet(path).select(
            F.lit(master).alias("table_name"), "entity_id", F.col("updated_at").cast("string"), "failed_columns"
        ))
    return reduce(DataFrame.union, parts)
