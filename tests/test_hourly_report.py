"""The wide hourly report against an independent DuckDB computation in long
form: every hour's statistics and every one of its 265 share texts."""

from __future__ import annotations

import math
import os

import pytest

from faresight.config import Profile
from faresight.jobs import _inputs, hourly as hourly_jobs
from faresight.operators.prepare import hourly_input
from faresight.plans import hourly

from helpers import data_root, duck

HOURLY_LONG_DUCKDB = """
WITH trips AS (
  SELECT * FROM yellow_2021_12 UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), input AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID, tip_amount, payment_type FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
    AND payment_type BETWEEN 1 AND 6 AND PULocationID BETWEEN 1 AND 265 AND tip_amount IS NOT NULL
), stats AS (
  SELECT hour, count(*) AS n, avg(tip_amount) AS avg_tip, stddev_pop(tip_amount) AS sd_pop,
         stddev_samp(tip_amount) AS sd_samp FROM input GROUP BY hour
), pay AS (
  SELECT hour, payment_type FROM (
    SELECT hour, payment_type, row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, payment_type) AS rn
    FROM input GROUP BY hour, payment_type) WHERE rn = 1
), zones AS (
  SELECT i.hour, PULocationID,
         rtrim(rtrim(printf('%.6f', count(*) / any_value(s.n)), '0'), '.') AS share_text
  FROM input i JOIN stats s USING (hour) GROUP BY i.hour, PULocationID
)
SELECT s.hour, strftime(s.hour, '%Y-%m-%d.%H:00') AS label, strftime(s.hour, '%Y-%m-%d %H:00:00.0') AS label_sql,
       s.avg_tip, s.sd_pop, s.sd_samp, p.payment_type,
       list(struct_pack(zone := z.PULocationID, text := z.share_text)) AS zone_texts
FROM stats s JOIN pay p USING (hour) JOIN zones z USING (hour)
GROUP BY ALL
"""


def _close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("single_pass", [False, True])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("profile", [Profile.CORE, Profile.SQL])
def test_hourly_report_matches_duckdb(spark, folder, profile, single_pass):
    path = os.path.join(data_root(), folder)
    report = hourly.hourly_activity_report(hourly_input(_inputs.trips(spark, path)), profile,
                                           single_pass=single_pass).collect()
    expected = {}
    for row in duck(path).execute(HOURLY_LONG_DUCKDB).fetchall():
        label = row[1] if profile == Profile.CORE else row[2]
        expected[label] = row
    assert len(report) == len(expected)
    for r in report:
        e = expected[r["hour"]]
        assert _close(r["avgTip"], e[3])
        assert _close(r["stdDevTip"], e[4] if profile == Profile.CORE else e[5])
        assert r["popPayment"] == e[6]
        texts = {z["zone"]: z["text"] for z in e[7]}
        for i in range(1, 266):
            assert r[f"perc_PU{i}"] == texts.get(i, "0"), (r["hour"], i)


def test_share_forms_agree(spark, small_dir):
    """Map, dense array and packed text hold the same distribution."""
    inp = hourly_input(_inputs.trips(spark, small_dir))
    maps = {r["hour"]: r["shares"] for r in hourly.hourly_shares(inp).collect()}
    arrays = {r["hour"]: r["shares"] for r in hourly.hourly_share_arrays(inp).collect()}
    packed = {r["hour_label"]: r["packed"] for r in hourly.hourly_share_packed(inp).collect()}
    assert maps.keys() == arrays.keys() and len(packed) == len(maps)
    for hour, m in maps.items():
        dense = arrays[hour]
        assert len(dense) == 265
        assert math.isclose(sum(dense), 1.0, rel_tol=1e-9)
        for zone in range(1, 266):
            assert math.isclose(dense[zone - 1], m.get(zone, 0.0), rel_tol=1e-12)
        label = f"{hour:%Y-%m-%d.%H}:00"
        assert len(packed[label].split("-")) == 265


def test_report_job_writes_sorted_csv_and_records(spark, small_dir):
    report = hourly_jobs.hourly_activity_report(spark, small_dir)
    assert len(report.columns) == 269
    hours = [r["hour"] for r in report.collect()]
    assert hours == sorted(hours)


def test_sql_statement_equals_dataframe_sql_profile(spark, small_dir):
    inp = hourly_input(_inputs.trips(spark, small_dir))
    frame = hourly.hourly_activity_report(inp, Profile.SQL)
    statement = hourly.hourly_activity_report_sql(spark, inp)
    assert frame.columns == statement.columns
    assert frame.exceptAll(statement).count() == 0 and statement.exceptAll(frame).count() == 0
