"""Jobs that treat archive days apart: a payload key for each day, and sketches of each day's contacts."""

from __future__ import annotations

import datetime as dt

import pytest

from flowsift.plans import contact_spread, day_keys
from tests.conftest import assert_same_rows, rows_of_spark

TWENTIETH, TWENTY_FIRST = dt.date(2026, 2, 20), dt.date(2026, 2, 21)


def test_shared_days_of_the_archive(spark, duck, tables_dir):
    assert_same_rows(day_keys.share_incident_days(spark, tables_dir), duck, day_keys.SHARED_DAYS_SQL)


def test_weekly_spread_is_close_to_exact_counts(spark, duck, tables_dir):
    got = {tuple(map(str, r[:2])): r[2] for r in contact_spread.weekly_contact_spread(spark, tables_dir).collect()}
    want = {(a, str(b)[:10]): n for a, b, n in duck.execute(contact_spread.EXACT_WEEKLY_SPREAD_SQL).fetchall()}
    assert got.keys() == want.keys()
    errors = sorted(abs(got[k] - n) / n for k, n in want.items())
    assert errors[-1] <= 0.1 and errors[int(0.95 * len(errors))] <= 0.05


def test_spans_of_days_from_stored_sketches(spark):
    schema = "SrcAddr string, DstAddr string, Dport string, flow_date date"
    days = [TWENTIETH + dt.timedelta(d) for d in (0, 6, 7, 20)]
    rows = [("a", f"10.32.0.{i}", None if i else "1", day) for i, day in enumerate(days)] * 2 + [("a", "10.32.0.0", "1", days[1]), ("b", "10.33.0.1", "1", days[0]), ("a", "10.32.0.9", "1", None)]
    sketches = contact_spread.daily_contacts(spark.createDataFrame(rows, schema))
    assert rows_of_spark(contact_spread.contacts_within(sketches)) == [("a", str(d), float(n)) for d, n in zip(days, (1, 2, 3, 1))]
    assert [r[2] for r in rows_of_spark(contact_spread.contacts_within(sketches, days=1))] == [1.0, 2.0, 1.0, 1.0]
