"""Every version of a master record with the time it was valid, and facts joined with the version of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.operators.masters import latest_by_key

VALIDITY = ["version", "valid_from", "valid_to", "is_current"]


def with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Number the versions of each entity and add the time each was valid, from its update to the next one's.

    ``versions`` has one row per ``key`` and ``updated_at``.  The first version
    also covers the time before its update, the last one has no end.
    """
    in_order = Window.partitionBy(key).orderBy(F.col("updated_at").asc_nulls_first())
    version = F.row_number().over(in_order)
    following = F.lead("updated_at").over(in_order)
    return versions.select(
        "*",
        version.alias("version"),
        F.when(version > 1, F.col("updated_at")).alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def merge_history(stored: DataFrame | None, versions: DataFrame, key: str) -> DataFrame:
    """A history that also holds the versions of a later export; versions that it no longer lists stay.

    Of two versions with the same time, the one that cleaning would pick stays.
    Merging the same versions again changes nothing.
    """
    columns = versions.columns
    if stored is not None:
        versions = latest_by_key(versions.unionByName(stored.select(*columns)), key, columns, every_version=True)
    return with_validity(versions, key)


def as_of(facts: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Each row of ``facts`` with the version of its ``key`` that was valid at its ``time``, as the struct ``then``.

    Rows without a time or without any version are left out.  An entity has few
    versions, so the join meets each fact a few times at most.
    """
    then = F.struct(*[c for c in history.columns if c != key]).alias("then")
    joined = facts.join(history.select(key, then), key)
    since = F.col("then.valid_from").isNull() | (F.col(time) >= F.col("then.valid_from"))
    until = F.col("then.valid_to").isNull() | (F.col(time) < F.col("then.valid_to"))
    return joined.filter(F.col(time).isNotNull() & since & until)


def price_deviations(items: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Order lines charged at another price than the product's list price at the time, with what that cost or gained.

    ``products`` is the products' history.  ``price_gap`` is for the whole line,
    before discount, and negative where too little was charged.
    """
    lines = items.select("event_id", "order_item_id", "product_id", "event_timestamp", "quantity", F.col("unit_price").alias("charged_price"))
    priced = as_of(lines, products, "product_id", "event_timestamp").withColumn("list_price", F.col("then.unit_price"))
    gap = F.col("charged_price") - F.col("list_price")
    known = ~F.isnan("charged_price") & ~F.isnan("list_price")
    return priced.filter(known & (F.abs(gap) > tolerance)).select(
        "event_id", "order_item_id", "product_id", "charged_price", "list_price", (gap * F.col("quantity")).alias("price_gap")
    )
