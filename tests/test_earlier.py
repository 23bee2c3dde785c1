"""The state of an earlier time, and recovery, take events that are parsed once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from supplyweave import queries
from supplyweave.operators import events as ev
from supplyweave.plans.lake import EarlierLake, Lake

from .conftest import rows_of


def test_earlier_silver_rows_equal_those_of_earlier_records(spark, data_dir):
    lake, before = Lake(spark, str(data_dir / "sf0.001")), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    records = lake.bronze("shipments").filter(F.col("eventhub_enqueued_timestamp") < F.lit(before))
    columns = ["event_id", "shipment_id", "eventhub_partition", "eventhub_offset"]
    found = rows_of(EarlierLake(lake, before).shipments, columns)
    assert found and found == rows_of(ev.build_silver(records, ev.SHIPMENTS), columns)


def test_recovery_parses_each_topic_once(spark, data_dir, monkeypatch):
    parse, calls = ev.parse_envelope, []
    monkeypatch.setattr(ev, "parse_envelope", lambda *args: calls.append(1) or parse(*args))
    queries.recover_rejected_events(spark, str(data_dir / "sf0.001"))
    assert len(calls) == 4
