"""Lookups give the same rows from stored versions as from the archive."""

import pytest

from testdata import data_dir
from roadflow.plans import incidents, speed


@pytest.mark.parametrize("as_of", ["2024-12-01T00:00:00Z", "2024-12-20T14:59:59Z", "2024-12-20T15:00:00Z",
                                   "2026-01-01T00:00:00Z"])
def test_profile_from_stored_versions(spark, stored, as_of):
    table, _ = stored
    want = speed.profile_as_of(spark, data_dir("odd"), as_of, profile_table=table).collect()
    got = speed.profile_as_of(spark, data_dir("odd"), as_of).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("as_of", ["2024-11-01T00:00:00Z", "2024-12-20T00:00:00Z", "2025-01-06T00:00:00Z"])
def test_reports_from_the_stored_table(spark, stored, as_of):
    _, table = stored
    want = incidents.reports_this_month(spark, data_dir("odd"), as_of, report_table=table).collect()
    assert incidents.reports_this_month(spark, data_dir("odd"), as_of).collect() == want


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("stored")
    speed.congestion_profile_backfill(spark, data_dir("odd"), profile_table=f"{root}/profile")
    incidents.incident_report_backfill(spark, data_dir("odd"), report_table=f"{root}/reports")
    return f"{root}/profile", f"{root}/reports"
