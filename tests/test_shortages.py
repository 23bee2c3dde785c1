"""Shortage alerts follow the stream, whatever order its batches come in (all movements made up for the tests)."""

from __future__ import annotations

import datetime as dt

from supplyweave.sources.tables import read_table
from supplyweave.streaming import shortages as sh

from .builders import bronze, movement


def at(day: int) -> str:
    return f"2026-03-{day:02d}T12:00:00Z"


def test_alerts_need_no_further_movement_and_late_rows_withdraw_them(spark, scratch):
    batches = [
        [movement("a1", "P1", "ST1", 5, at(1)), movement("b1", "P2", "ST1", 3, at(1)), movement("c1", "P3", "ST1", 50, at(1))],
        [movement("a3", "P1", "ST1", 2, at(9)), movement("c2", "P3", "ST1", 4, at(12)), movement("c3", "P3", "ST1", 40, at(14))],
        [movement("a2", "P1", "ST1", 30, at(5))],  # late: the shortage of P1 was over in between
    ]
    as_of, seen = dt.datetime(2026, 3, 13, 12, tzinfo=dt.timezone.utc), []
    for k, batch in enumerate(batches):
        bronze(spark, "inventory_updated", batch, dt.datetime(2026, 3, 20, k)).write.parquet(f"{scratch}/bronze/batch={k}")
        stream = read_table(spark, scratch, "bronze", streaming=True).drop("batch")
        sh.start_tracking(stream, f"{scratch}/silver", f"{scratch}/state", f"{scratch}/ck").awaitTermination()
        alerts = sh.shortage_alerts(spark, f"{scratch}/state", dt.timedelta(days=7), as_of).collect()
        seen.append(sorted((r.product_id, r.started_at.day, r.lowest_stock) for r in alerts))
    assert seen == [[("P1", 1, 5), ("P2", 1, 3)], [("P1", 1, 2), ("P2", 1, 3)], [("P2", 1, 3)]]
