"""Written times are UTC in any session."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplyweave.functions.columns import utc_text


def test_utc_text_does_not_depend_on_the_session(spark):
    micros = [0, 1_774_746_000_000_001, 1_792_890_000_000_000, -1]
    found = []
    try:
        for zone in ("Europe/Stockholm", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = spark.createDataFrame([(m,) for m in micros], "m long").select(utc_text(F.timestamp_micros("m")))
            found.append([r[0] for r in rows.collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
    assert found[0][0] == "1970-01-01T00:00:00.000000Z" and found[0][1].endswith("000001Z")
    assert found[0][3] == "1969-12-31T23:59:59.999999Z"
