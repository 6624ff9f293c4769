"""Results do not depend on the session time zone: zone-less times stay zone-less, epoch times are UTC."""

from __future__ import annotations

from collections import Counter

import pytest

from orderflow.plans import feeds, reports

JOBS = (
    reports.customer_order_gaps, reports.daily_revenue, reports.orders_by_weekday_hour, reports.cart_build_time,
    feeds.late_arriving_files, feeds.change_feed_lag, feeds.changes_per_order, feeds.orders_as_of,
    feeds.landing_outcomes_daily,
)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_time_zone(spark, sf01, job):
    before = Counter(tuple(r) for r in job(spark, sf01).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = Counter(tuple(r) for r in job(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
