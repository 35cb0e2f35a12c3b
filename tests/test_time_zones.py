"""Time-derived queries give the same rows whatever the session time zone."""

from __future__ import annotations

import pytest

from carlot.functions import calendars as K
from carlot.plans import quality, sources

QUERIES = {
    "page_fetch_times": sources.page_fetch_times,
    "late_file_report": sources.late_file_report,
    "check_daily_count_anomalies": quality.check_daily_count_anomalies,
}


@pytest.fixture()
def far_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_local_today_ignores_session_zone(spark, far_zone):
    assert str(spark.range(1).select(K.today_in("Australia/Sydney", "2024-03-31 20:00:00")).first()[0]) == "2024-04-01"
