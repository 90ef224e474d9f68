"""The command line runs jobs and reports over a data folder."""

from __future__ import annotations

import pytest

from faresight.__main__ import _jobs, main


def test_every_job_is_reachable_by_name():
    jobs = _jobs()
    for name in ("monthly_tip_report", "hourly_activity_report", "daily_destinations_report",
                 "refresh_all_reports", "stream_ingest_trips", "trip_quality_summary"):
        assert name in jobs


def test_job_and_report_commands(spark, small_dir, capsys):
    assert main(["job", "hour_totals", small_dir]) == 0
    assert "hour_totals:" in capsys.readouterr().out
    assert main(["report", "monthly", small_dir]) == 0
    assert "monthly: 3 rows" in capsys.readouterr().out


def test_unknown_job_is_an_error(spark, small_dir):
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", small_dir])
