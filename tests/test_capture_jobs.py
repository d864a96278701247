"""Capture-line jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from flowsift.plans import capture
from tests.conftest import assert_same_rows

CASES = {
    "parse_flow_lines": (capture.parse_flow_lines, capture.PARSED_FLOW_LINES_SQL),
    "quarantine_invalid_lines": (capture.quarantine_invalid_lines, capture.QUARANTINED_LINES_SQL),
    "find_broken_lines": (capture.find_broken_lines, capture.BROKEN_LINES_SQL),
    "late_flow_lines": (capture.late_flow_lines, capture.LATE_LINES_SQL),
    "ingest_file_summary": (capture.ingest_file_summary, capture.FILE_SUMMARY_SQL),
    "hourly_flow_counts": (capture.hourly_flow_counts, capture.HOURLY_FLOW_COUNTS_SQL),
    "smb_rdp_hourly_series": (capture.smb_rdp_hourly_series, capture.SMB_RDP_HOURLY_SERIES_SQL),
    "port_spread_monitored": (capture.port_spread_monitored, capture.PORT_SPREAD_SQL),
    "distinct_contacts_monitored": (capture.distinct_contacts_monitored, capture.DISTINCT_CONTACTS_SQL),
    "contact_counts_per_source": (capture.contact_counts_per_source, capture.CONTACT_COUNTS_SQL),
    "extract_port_lines": (capture.extract_port_lines, capture.PORT_LINES_SQL),
    "raw_lines_for_watchlist": (capture.raw_lines_for_watchlist, capture.WATCHLISTED_RAW_LINES_SQL),
    "missing_capture_hours": (capture.missing_capture_hours, capture.MISSING_HOURS_SQL),
    "file_arrival_delays": (capture.file_arrival_delays, capture.ARRIVAL_DELAYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, duck, tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duck, sql)
