"""Keep the history of the five masters as tables, and bring it up to date with later exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyweave.operators.history import merge_history
from supplyweave.plans.jobs import CLEANERS, write_snapshot
from supplyweave.plans.lake import Lake
from supplyweave.sources.tables import read_if_stored


def master_versions(lake: Lake, master: str) -> DataFrame:
    """All valid versions of a master's records, cleaned: one row per id and update time."""
    return CLEANERS[master](lake.raw_master(master), every_version=True)


def build_master_history(lake: Lake, target: str, stored: str | None = None) -> DataFrame:
    """Write one history table per master to ``target``: all clean columns, and when each version was valid.

    ``stored`` is the folder of the history so far, which must be another one:
    the caller switches to ``target`` once it is complete.  Returns one row per
    version of all tables.
    """
    parts = []
    for master in CLEANERS:
        versions = master_versions(lake, master)
        key = versions.columns[0]
        old = read_if_stored(lake.spark, f"{stored}/{master}") if stored else None
        write_snapshot(merge_history(old, versions, key), f"{target}/{master}")
        parts.append(lake.spark.read.parquet(f"{target}/{master}").select(
            F.lit(master).alias("table_name"), F.col(key).alias("entity_id"), "version", "valid_from", "valid_to", "is_current"
        ))
    return reduce(DataFrame.unionByName, parts)
