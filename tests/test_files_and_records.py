"""CSV report files and serving records: field counts, order, texts that
parse back to the report's numbers, and the fields a record omits."""

from __future__ import annotations

import math

from faresight.config import Profile
from faresight.jobs import _inputs, serving
from faresight.operators.prepare import hourly_input, tip_input
from faresight.plans import hourly, monthly


def test_hourly_csv_lines(spark, small_dir):
    lines = [r["line"] for r in serving.hourly_csv_lines(spark, small_dir).orderBy("line_no").collect()]
    header = lines[0].split(";")
    assert header[:4] == ["hour", "avgTip", "stdDevTip", "popPayment"] and header[-1] == "perc_PU265"
    assert all(len(line.split(";")) == 269 for line in lines)
    hours = [line.split(";")[0] for line in lines[1:]]
    assert hours == sorted(hours)
    report = {r["hour"]: r for r in hourly.hourly_activity_report(hourly_input(_inputs.trips(spark, small_dir)))
              .collect()}
    for line in lines[1:]:
        fields = line.split(";")
        row = report[fields[0]]
        assert math.isclose(float(fields[1]), row["avgTip"], rel_tol=1e-9)
        assert math.isclose(float(fields[2]), row["stdDevTip"], rel_tol=1e-9, abs_tol=1e-12)
        assert fields[4:] == [row[f"perc_PU{i}"] for i in range(1, 266)]


def test_sql_profile_csv_lines_leave_single_trip_deviation_empty(spark, small_dir):
    lines = [r["line"] for r in serving.hourly_csv_lines_sql(spark, small_dir).orderBy("line_no").collect()]
    assert lines[1].split(";")[0].endswith(":00:00.0")
    report = {r["hour"]: r for r in hourly.hourly_activity_report_sql(
        spark, hourly_input(_inputs.trips(spark, small_dir))).collect()}
    for line in lines[1:]:
        fields = line.split(";")
        assert (fields[2] == "") == (report[fields[0]]["stdDevTip"] is None)


def test_monthly_csv_lines_sql_sort_months_numerically(spark, small_dir):
    lines = [r["line"] for r in serving.monthly_csv_lines_sql(spark, small_dir).orderBy("line_no").collect()]
    assert lines[0] == "year;month;avgRatio;count"
    assert [tuple(line.split(";")[:2]) for line in lines[1:]] == [("2021", "12"), ("2022", "1"), ("2022", "2")]
    report = {(r["year"], r["month"]): r for r in monthly.monthly_tip_report(
        tip_input(_inputs.trips(spark, small_dir)), Profile.SQL).collect()}
    for line in lines[1:]:
        y, m, ratio, count = line.split(";")
        assert math.isclose(float(ratio), report[(int(y), m)]["avgRatio"], rel_tol=1e-9)
        assert int(count) == report[(int(y), m)]["count"]


def test_monthly_csv_lines_core(spark, small_dir):
    lines = [r["line"] for r in serving.monthly_csv_lines(spark, small_dir).orderBy("line_no").collect()]
    assert [line.split(";")[1] for line in lines[1:]] == ["12", "01", "02"]


def test_hourly_records_carry_report_values(spark, small_dir):
    report = {r["hour"]: r for r in hourly.hourly_activity_report(hourly_input(_inputs.trips(spark, small_dir)))
              .collect()}
    records = serving.hourly_kv_records(spark, small_dir).collect()
    by_key: dict = {}
    for r in records:
        by_key.setdefault(r["hash_key"], {})[r["field"]] = r["value"]
    assert by_key.keys() == report.keys()
    for hour, fields in by_key.items():
        row = report[hour]
        assert fields["Hour"] == hour
        assert math.isclose(float(fields["AvgTip"]), row["avgTip"], rel_tol=1e-9)
        assert fields["MostPopularPayment"] == str(row["popPayment"])
        zones = {int(f[3:]): v for f, v in fields.items() if f.startswith("Loc")}
        assert zones == {i: row[f"perc_PU{i}"] for i in range(1, 266) if row[f"perc_PU{i}"] != "0"}


def test_sql_records_omit_null_values(spark, small_dir):
    records = serving.hourly_kv_records_sql(spark, small_dir).collect()
    assert all(r["value"] is not None for r in records)
    assert all(" " in r["hash_key"] and r["hash_key"].endswith(":00:00.0") for r in records)
    monthly_records = serving.monthly_kv_records_sql(spark, small_dir).collect()
    assert {r["hash_key"] for r in monthly_records} == {"2021/12", "2022/01", "2022/02"}
    assert all(float(r["value"]) >= 0 for r in monthly_records if r["field"] == "avg_ratio")
