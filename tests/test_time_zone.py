"""Results do not depend on the session time zone: all times are wall-clock values."""

import pytest

from gaugeline.plans import jobs

QUERIES = ["utc_offset_hours", "incremental_delta", "split_timestamp_offset", "sync_lag", "late_rows"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_session_zone(spark, sf0001, name):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, sf0001).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        other = getattr(jobs, name)(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    as_text = sorted(tuple(str(v) for v in r) for r in utc)
    assert as_text == sorted(tuple(str(v) for v in r) for r in other)
