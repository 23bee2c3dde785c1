"""Goods brought back to stores: checks against what was bought, and return rates per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.functions.columns import passes

PROOF = ["proof", "product_id"]


def _proofs(order_id: str, customer_id: str) -> Column:
    """What can tie goods to a purchase: the receipt's order and the customer."""
    return F.array(F.struct(F.lit("order").alias("kind"), F.col(order_id).alias("id")),
                   F.struct(F.lit("customer").alias("kind"), F.col(customer_id).alias("id")))


def check_returns(returns: DataFrame, items: DataFrame) -> DataFrame:
    """One row per ``return_id`` with ``suspicions``, the sorted reasons to look at it (empty if there are none).

    * ``no_proof``: neither an order nor a customer, or no product, is named;
    * ``never_bought``: no such purchase up to the return date;
    * ``refund_above_price``: more is refunded than any such order line cost;
    * ``returned_before``: more lines came back by then than were bought.

    A return with a receipt is compared with that order, any other with all
    purchases of the customer.  Purchases and returns are first summed per day,
    so that a busy customer's history is at most one entry per calendar day.
    """
    bought = items.filter("event_timestamp IS NOT NULL").select(
        F.explode(_proofs("order_id", "customer_id")).alias("proof"), "product_id", F.to_date("event_timestamp").alias("day"), "line_total"
    ).filter("proof.id IS NOT NULL")
    days = bought.groupBy(*PROOF, "day").agg(F.count("*").alias("lines"), F.max("line_total").alias("price"))
    history = days.groupBy(*PROOF).agg(F.collect_list(F.struct("day", "lines", "price")).alias("history"))

    named = returns.dropDuplicates(["return_id"]).withColumn(
        "proof", F.when(F.col("order_id").isNotNull(), _proofs("order_id", "customer_id")[0]).otherwise(_proofs("order_id", "customer_id")[1])
    )
    earlier = Window.partitionBy(*PROOF).orderBy("return_date").rowsBetween(Window.unboundedPreceding, -1)
    per_day = named.groupBy(*PROOF, "return_date").agg(F.count("*").alias("n"))
    per_day = per_day.select(*PROOF, "return_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy(*PROOF, "return_date").orderBy("return_id"))

    ready = named.withColumn("nth", nth).join(per_day, [*PROOF, "return_date"], "left").join(history, PROOF, "left")
    known = F.filter("history", lambda d: d["day"] <= F.col("return_date"))
    ready = ready.withColumn("known", F.coalesce(known, F.array().cast(history.schema["history"].dataType)))
    lines = F.aggregate("known", F.lit(0).cast("bigint"), lambda total, d: total + d["lines"])
    checkable = F.col("proof.id").isNotNull() & F.col("product_id").isNotNull()
    found = F.size("known") > 0
    reasons = {
        "never_bought": checkable & ~found,
        "no_proof": ~checkable,
        "refund_above_price": found & (F.col("refund_amount") > F.array_max(F.transform("known", lambda d: d["price"])) + 0.005),
        "returned_before": found & (F.col("before") + F.col("nth") > lines),
    }
    suspicions = F.array_compact(F.array(*[F.when(passes(c), F.lit(name)) for name, c in reasons.items()]))
    return ready.select(
        "return_id", "order_id", "product_id", "customer_id", "store_id", "return_date", "refund_amount", suspicions.alias("suspicions")
    )


def product_return_rates(items: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per product that was sold or brought back: lines sold and returned, refunds, and the main reason.

    Rejected returns do not count, repeated ones count once.  Of equally
    frequent reasons the smallest is named.  Sales and returns are reduced to
    one row per product before they are joined.
    """
    sold = items.groupBy("product_id").agg(F.count("*").alias("sold_line_count"))
    accepted = returns.dropDuplicates(["return_id"]).filter(
        F.col("product_id").isNotNull() & (F.col("return_status") != "rejected")
    )
    reasons = accepted.groupBy("product_id", "return_reason").agg(
        F.count("*").alias("n"), F.sum(F.coalesce(F.nanvl("refund_amount", F.lit(None)), F.lit(0.0))).alias("refunds")
    )
    brought_back = reasons.groupBy("product_id").agg(
        F.sum("n").alias("returned"), F.sum("refunds").alias("refunds"),
        F.min(F.struct((-F.col("n")).alias("n"), "return_reason")).alias("main"),
    )
    return sold.join(brought_back, "product_id", "full").select(
        "product_id",
        F.coalesce("sold_line_count", F.lit(0)).alias("sold_line_count"),
        F.coalesce("returned", F.lit(0)).alias("returned_line_count"),
        F.when(F.col("sold_line_count") > 0, F.coalesce("returned", F.lit(0)) / F.col("sold_line_count")).alias("return_rate"),
        F.coalesce("refunds", F.lit(0.0)).alias("refund_total"),
        F.col("main.return_reason").alias("main_return_reason"),
    )
