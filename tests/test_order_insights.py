"""Demand forecasts, fraud probabilities and checks of returned goods (all records made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from supplyweave.operators import fraud, planning, returns
from supplyweave.plans.jobs import write_snapshot
from supplyweave.plans.lake import Lake

DAY = dt.datetime(2026, 3, 1, 12)


def test_forecast_follows_recent_demand(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    steady = [("steady", 2, DAY - dt.timedelta(days=d)) for d in range(1, 61)]
    grown = [("grown", 4 if d <= 30 else 0, DAY - dt.timedelta(days=d)) for d in range(1, 61)]
    once = [("once", 28, DAY - dt.timedelta(days=1)), ("later", 5, DAY + dt.timedelta(days=1))]
    items = spark.createDataFrame(steady + grown + once, "product_id string, quantity int, event_timestamp timestamp")
    found = {r.product_id: r.expected_units for r in planning.demand_forecast(items, start, 28, half_life_days=30).collect()}
    assert found.keys() == {"steady", "grown", "once"}
    assert found["steady"] == pytest.approx(56)
    assert found["grown"] == pytest.approx(28 * 4 * 2 / 3)  # the newer half of the history weighs twice as much
    assert 28 < found["once"] < 56


def test_fraud_scores_rank_unseen_reviews(spark, data_dir, scratch):
    write_snapshot(spark.range(3), f"{scratch}/any")  # a write that counts its rows leaves its mark on the session
    lake = Lake(spark, str(data_dir / "sf0.01"))
    signals = fraud.order_signals(lake.orders, lake.order_items, lake.customers)
    labels = fraud.review_outcomes(lake.raw("order_reviews"))
    unseen = F.pmod(F.xxhash64("event_id"), F.lit(3)) == 0
    scored = fraud.score_orders(signals, labels.filter(~unseen))
    assert scored.count() == lake.orders.count()
    judged = scored.join(labels.filter(unseen), "event_id")
    assert BinaryClassificationEvaluator(rawPredictionCol="fraud_probability").evaluate(judged) > 0.7
    assert fraud.score_orders(signals, labels.filter("label = 0")).filter("fraud_probability IS NOT NULL").isEmpty()


def test_only_the_latest_closed_outcome_counts(spark):
    reviews = spark.createDataFrame(
        [(1, "e1", DAY, "fraud"), (1, "e1", DAY + dt.timedelta(1), " Legitimate\t"), (2, "e2", None, None),
         (3, "e3", DAY, "unclear"), (4, "e4", DAY, " FRAUD"), (4, "e4", DAY, " FRAUD")],
        "review_id long, order_event_id string, closed_at timestamp, outcome string",
    )
    assert sorted(map(tuple, fraud.review_outcomes(reviews).collect())) == [("e1", 0.0), ("e4", 1.0)]


def test_suspicious_returns(spark):
    items = spark.createDataFrame(
        [("O1", "C1", "P1", DAY, 10.0), ("O2", "C1", "P2", DAY, 20.0), ("O3", "C1", "P2", DAY + dt.timedelta(5), 30.0)],
        "order_id string, customer_id string, product_id string, event_timestamp timestamp, line_total double",
    )
    day = DAY.date()
    rows = [
        (1, "O1", "P1", "C1", day, 10.0), (1, "O1", "P1", "C1", day, 10.0),  # an exact copy
        (2, "O1", "P1", "C1", day + dt.timedelta(1), None),  # back a second time
        (3, None, "P2", "C1", day + dt.timedelta(1), 25.0),  # the dearer line was bought later
        (4, None, "P2", "C1", day + dt.timedelta(6), 25.0),
        (5, None, "P1", "C2", day, 5.0), (6, "O2", "P2", "C1", day - dt.timedelta(1), 5.0),
        (7, None, "P1", None, day, 5.0), (8, "O1", None, "C1", day, None),
    ]
    back = spark.createDataFrame(
        rows, "return_id long, order_id string, product_id string, customer_id string, return_date date, refund_amount double"
    ).withColumn("store_id", F.lit("T1"))
    found = {r.return_id: r.suspicions for r in returns.check_returns(back, items).collect()}
    assert found == {
        1: [], 2: ["returned_before"], 3: ["refund_above_price"], 4: [], 5: ["never_bought"],
        6: ["never_bought"], 7: ["no_proof"], 8: ["no_proof"],
    }
