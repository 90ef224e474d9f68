"""Hand-computed cases for the decisions the reports make: zero divisors,
deviations, ties, labels, time keys, dirty codes and empty input."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from faresight.config import Profile, StudyPeriod
from faresight.functions.keys import with_time_keys
from faresight.operators import aggregates as agg
from faresight.operators.prepare import destination_input, hourly_input, tip_input
from faresight.operators.ranking import top_destinations
from faresight.plans import daily, hourly, monthly
from faresight.sinks.records import hourly_records, monthly_records
from faresight.sources.zones import ZoneLookupError, load_zone_lookup
from helpers import trips

DEC = datetime(2021, 12, 10, 12, 0)


def _ratio_rows(*amounts):
    return [{"tip_amount": t, "tolls_amount": tolls, "total_amount": total,
             "tpep_dropoff_datetime": DEC} for t, tolls, total in amounts]


def test_zero_over_zero_counts_as_zero_in_core_and_is_skipped_in_sql(spark):
    df = tip_input(trips(spark, *_ratio_rows((2.0, 0.0, 10.0), (3.0, 5.0, 20.0), (0.0, 0.0, 0.0))))
    row = agg.monthly_ratio(df).first()
    assert row["trips"] == 3 and row["zero_divisor_trips"] == 1
    assert math.isclose(row["avg_ratio_core"], 0.4 / 3)
    assert math.isclose(row["avg_ratio_sql"], 0.2)
    core = monthly.monthly_tip_report(df, Profile.CORE).first()
    assert (core["month"], core["avgRatio"], core["count"]) == ("12", "0.1333", 3)
    sql = monthly.monthly_tip_report(df, Profile.SQL).first()
    assert sql["month"] == "12" and math.isclose(sql["avgRatio"], 0.2)


def test_x_over_zero_is_infinite_in_core_and_null_in_sql(spark):
    df = tip_input(trips(spark, *_ratio_rows((1.0, 5.0, 5.0))))
    row = agg.monthly_ratio(df).first()
    assert row["avg_ratio_core"] == float("inf") and row["avg_ratio_sql"] is None
    assert monthly.monthly_tip_report(df).first()["avgRatio"] == "∞"
    neg = agg.monthly_ratio(tip_input(trips(spark, *_ratio_rows((-1.0, 5.0, 5.0))))).first()
    assert neg["avg_ratio_core"] == float("-inf")
    both = agg.monthly_ratio(tip_input(trips(spark, *_ratio_rows((1.0, 5.0, 5.0), (-1.0, 5.0, 5.0))))).first()
    assert math.isnan(both["avg_ratio_core"])


def _hour_rows(*tips, payments=None):
    payments = payments or [1] * len(tips)
    return [{"tpep_pickup_datetime": datetime(2021, 12, 1, 5, 30), "tip_amount": t, "payment_type": p}
            for t, p in zip(tips, payments)]


def test_deviations_population_and_sample(spark):
    row = agg.hourly_tip_stats(hourly_input(trips(spark, *_hour_rows(1.0, 3.0)))).first()
    assert row["avg_tip"] == 2.0 and row["stddev_pop_tip"] == 1.0
    assert math.isclose(row["stddev_samp_tip"], math.sqrt(2))


def test_single_trip_deviation(spark):
    row = agg.hourly_tip_stats(hourly_input(trips(spark, *_hour_rows(4.0)))).first()
    assert row["stddev_pop_tip"] == 0.0 and row["stddev_samp_tip"] is None
    report = hourly.hourly_activity_report(hourly_input(trips(spark, *_hour_rows(4.0))), Profile.SQL).first()
    assert report["stdDevTip"] is None


def test_equal_values_give_zero_not_nan(spark):
    row = agg.hourly_tip_stats(hourly_input(trips(spark, *_hour_rows(0.1, 0.1, 0.1)))).first()
    assert row["stddev_pop_tip"] == 0.0


def test_payment_tie_goes_to_lowest_code(spark):
    inp = hourly_input(trips(spark, *_hour_rows(1.0, 1.0, 1.0, 1.0, 1.0, payments=[3, 3, 2, 2, 5])))
    assert agg.hourly_summary(inp).first()["payment_type"] == 2
    mode = agg.payment_mode(agg.hour_payment_counts(inp)).first()
    assert (mode["payment_type"], mode["trips"]) == (2, 2)


def _dest_rows(day: int, zones):
    return [{"tpep_dropoff_datetime": datetime(2021, 12, day, 10, 0), "DOLocationID": z} for z in zones]


def test_top_five_ties_take_lower_zone_ids(spark):
    stats = agg.day_zone_stats(destination_input(trips(spark, *_dest_rows(3, [6, 5, 4, 3, 2, 1]))))
    top = top_destinations(stats, 5).orderBy("rank").collect()
    assert [r["DOLocationID"] for r in top] == [1, 2, 3, 4, 5]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_short_days_are_padded_and_never_mixed(spark, small_dir):
    from faresight.jobs import _inputs
    lookup = _inputs.zone_lookup(spark, small_dir)
    rows = _dest_rows(3, [7, 7, 8, 9]) + _dest_rows(4, [1, 2, 3, 4, 5])
    report = daily.daily_destinations_report(destination_input(trips(spark, *rows)), lookup).orderBy("day").collect()
    assert len(report) == 2
    first, second = report
    assert first["day"] == "2021-12-03" and first["trips1"] == "2" and first["location4"] is None
    assert first["trips4"] is None and first["stDevFareAmount5"] is None
    assert all(second[f"trips{r}"] == "1" for r in range(1, 6))
    wide = daily.daily_destinations_wide(destination_input(trips(spark, *rows))).orderBy("day").first()
    assert wide["location_id1"] == 7 and wide["location_id4"] is None


def test_hour_labels_of_both_profiles(spark):
    df = with_time_keys(trips(spark, {"tpep_pickup_datetime": datetime(2021, 12, 1, 5, 30)})).first()
    assert df["hour_label"] == "2021-12-01.05:00"
    assert df["hour_label_sql"] == "2021-12-01 05:00:00.0"
    assert df["pickup_hour"] == datetime(2021, 12, 1, 5, 0)


def test_months_sort_numerically_and_print_per_profile(spark):
    period = StudyPeriod(datetime(2022, 1, 1), datetime(2023, 1, 1))
    rows = [{"tpep_dropoff_datetime": datetime(2022, 10, 5), "tip_amount": 1.0, "total_amount": 11.0},
            {"tpep_dropoff_datetime": datetime(2022, 2, 5), "tip_amount": 1.0, "total_amount": 11.0}]
    inp = tip_input(trips(spark, *rows), period)
    core = monthly.monthly_tip_report(inp, Profile.CORE).orderBy(*monthly.report_order()).collect()
    sql = monthly.monthly_tip_report(inp, Profile.SQL).orderBy(*monthly.report_order()).collect()
    assert [r["month"] for r in core] == ["02", "10"]
    assert [r["month"] for r in sql] == ["2", "10"]
    keys = {r["hash_key"] for r in monthly_records(monthly.monthly_tip_report(inp, Profile.SQL),
                                                   full_precision=True).collect()}
    assert keys == {"2022/02", "2022/10"}


def test_shares_are_fractions_and_zero_shares_publish_no_field(spark):
    rows = [{"tpep_pickup_datetime": datetime(2021, 12, 2, 8, 1), "PULocationID": z} for z in (1, 1, 7, 265)]
    inp = hourly_input(trips(spark, *rows))
    report = hourly.hourly_activity_report(inp).first()
    assert report["perc_PU1"] == "0.5" and report["perc_PU7"] == "0.25" and report["perc_PU265"] == "0.25"
    assert report["perc_PU2"] == "0"
    fields = {r["field"] for r in hourly_records(hourly.hourly_activity_report(inp)).collect()}
    assert {f for f in fields if f.startswith("Loc")} == {"Loc1", "Loc7", "Loc265"}


def _zone_table(spark, rows):
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")


def test_zone_lookup_drops_header_and_unknown_ids_get_null(spark):
    raw = _zone_table(spark, [("LocationID", "Borough", "Zone", "service_zone"), ("1", "EWR", "Newark", "EWR"),
                              ("2", None, None, None)])
    lookup = load_zone_lookup(raw)
    assert lookup.rows == 2
    labels = {r["LocationID"]: r["label"] for r in lookup.df.collect()}
    assert labels == {1: "EWR - Newark", 2: "null - null"}
    rows = _dest_rows(3, [1, 999])
    top = daily.top_destinations_per_day(destination_input(trips(spark, *rows)), lookup).collect()
    assert {r["DOLocationID"]: r["label"] for r in top} == {1: "EWR - Newark", 999: None}


def test_zone_lookup_rejects_repeated_ids(spark):
    raw = _zone_table(spark, [("1", "A", "x", "s"), ("1", "B", "y", "s")])
    with pytest.raises(ZoneLookupError):
        load_zone_lookup(raw)


def test_midnight_crossing_trip_keys(spark):
    row = {"tpep_pickup_datetime": datetime(2021, 12, 31, 23, 55),
           "tpep_dropoff_datetime": datetime(2022, 1, 1, 0, 10)}
    keys = with_time_keys(trips(spark, row)).first()
    assert keys["pickup_hour"] == datetime(2021, 12, 31, 23, 0)
    assert (keys["dropoff_year"], keys["dropoff_month"], keys["month_label"]) == (2022, 1, "2022/01")
    assert keys["dropoff_day"] == date(2022, 1, 1)


def test_time_keys_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = with_time_keys(trips(spark, {"tpep_pickup_datetime": datetime(2022, 3, 13, 2, 30)})).first()
        assert row["hour_label"] == "2022-03-13.02:00"
        assert row["pickup_hour"] == datetime(2022, 3, 13, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dirty_codes_are_removed_from_hourly_input(spark):
    t = datetime(2021, 12, 2, 8, 0)
    rows = [{"tpep_pickup_datetime": t, "payment_type": 0}, {"tpep_pickup_datetime": t, "payment_type": 7},
            {"tpep_pickup_datetime": t, "PULocationID": 0}, {"tpep_pickup_datetime": t, "PULocationID": 266},
            {"tpep_pickup_datetime": t, "tip_amount": None}, {"tpep_pickup_datetime": t}]
    assert hourly_input(trips(spark, *rows)).count() == 1


def test_period_bounds_are_half_open(spark):
    rows = [{"tpep_dropoff_datetime": datetime(2021, 12, 1, 0, 0)},
            {"tpep_dropoff_datetime": datetime(2022, 3, 1, 0, 0)},
            {"tpep_dropoff_datetime": datetime(2021, 11, 30, 23, 59, 59)}]
    assert tip_input(trips(spark, *rows)).count() == 1


def test_empty_input_gives_no_rows_with_full_schema(spark):
    empty = trips(spark).where(F.lit(False))
    report = hourly.hourly_activity_report(hourly_input(empty))
    assert report.count() == 0 and len(report.columns) == 269
    assert monthly.monthly_tip_report(tip_input(empty)).count() == 0


def test_a_mean_of_almost_zero_has_no_sign(spark):
    from faresight.functions.text import format_decimal

    values = spark.createDataFrame([(-1e-17,), (-0.5,), (None,)], "x double")
    assert [r[0] for r in values.select(format_decimal("x", 4)).collect()] == ["0", "-0.5", None]
