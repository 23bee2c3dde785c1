"""How likely each order is fraud, learned from the outcomes of earlier fraud reviews."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.functions.columns import passes, pick_one

NIGHT_ENDS = 6  # hour, UTC
NEW_CUSTOMER_DAYS = 365


def review_outcomes(reviews: DataFrame) -> DataFrame:
    """``(event_id, label)`` of reviewed orders: 1.0 for fraud, 0.0 for legitimate.

    A reopened review counts with its latest outcome.  Open and unclear reviews give no label.
    """
    outcome = F.regexp_replace(F.lower("outcome"), "[^a-z]", "").alias("outcome")
    closed = reviews.filter("closed_at IS NOT NULL").select(F.col("order_event_id").alias("event_id"), "closed_at", "review_id", outcome)
    latest = pick_one(closed, ["event_id"], [F.col("closed_at"), F.col("review_id"), F.col("outcome")], keep=["outcome"])
    return latest.filter(F.col("outcome").isin("fraud", "legitimate")).select(
        "event_id", (F.col("outcome") == "fraud").cast("double").alias("label")
    )


def order_signals(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """What is known of an order when it is placed, as numbers: one row per order."""
    sizes = items.groupBy("event_id").agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
    known = customers.select("customer_id", "signup_date")
    hour = F.pmod(F.floor(F.unix_seconds("event_timestamp") / 3600), F.lit(24))

    def size(column: str) -> Column:
        return F.log1p(F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)))

    def flag(condition: Column) -> Column:
        return passes(condition).cast("double")

    signals = {
        "total": size("order_total"),
        "units": size("units"),
        "lines": size("lines"),
        "gift_card": flag(F.col("payment_method") == "gift_card"),
        "invoice": flag(F.col("payment_method") == "invoice"),
        "online": flag(F.lower(F.trim("order_channel")) != "store"),
        "at_night": flag(hour < NIGHT_ENDS),
        "unknown_customer": flag(F.col("signup_date").isNull()),
        "new_customer": flag(F.date_diff("event_timestamp", "signup_date") < NEW_CUSTOMER_DAYS),
    }
    joined = orders.join(sizes, "event_id", "left").join(known, "customer_id", "left")
    return joined.select("event_id", "order_id", "customer_id", "order_total", F.struct(*[c.alias(n) for n, c in signals.items()]).alias("signals"))


def score_orders(signals: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order with its ``fraud_probability`` by a logistic regression on the labelled ones.

    The probability is null if the labelled orders lack either outcome.  It is
    computed from the model's weights by column expressions, so scoring needs no
    Python and no fitted model in the tasks.
    """
    names = signals.schema["signals"].dataType.fieldNames()
    labelled = signals.join(labels, "event_id").select("signals.*", "label")
    training = VectorAssembler(inputCols=names, outputCol="features").transform(labelled).select("features", "label").persist()
    outcomes = training.agg(F.count_distinct("label")).first()[0]
    if outcomes < 2:
        training.unpersist()
        return signals.drop("signals").withColumn("fraud_probability", F.lit(None).cast("double"))
    model = LogisticRegression(regParam=0.001).fit(training)
    training.unpersist()
    odds = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients.toArray().tolist()):
        odds = odds + weight * F.col(f"signals.{name}")
    return signals.select("event_id", "order_id", "customer_id", "order_total", (1 / (1 + F.exp(-odds))).alias("fraud_probability"))
