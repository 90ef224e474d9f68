"""Jobs over a folder of a few trips whose results can be worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from faresight.jobs import serving
from faresight.jobs import trips as trip_jobs
from helpers import trips


def _trip(day: int, hour: int, **more) -> dict:
    return {"tpep_pickup_datetime": datetime(2021, 12, day, hour, 5), "tpep_dropoff_datetime": datetime(2021, 12, day, hour, 30), **more}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("trips"))
    december = trips(spark,
                     _trip(10, 8, PULocationID=5, tip_amount=1.0, payment_type=2),
                     _trip(10, 8, PULocationID=5, tip_amount=3.0, payment_type=1),
                     _trip(10, 8, PULocationID=7, tip_amount=None),            # no report of tips reads it
                     _trip(10, 8, PULocationID=7, tip_amount=9.0, payment_type=0, passenger_count=None),
                     _trip(11, 9, PULocationID=9, tip_amount=0.0, payment_type=2))
    december.coalesce(1).write.parquet(f"{base}/yellow_2021_12.parquet")
    late = trips(spark, _trip(1, 0, tpep_pickup_datetime=datetime(2009, 1, 1), tpep_dropoff_datetime=datetime(2009, 1, 1, 1)))
    (late.withColumn("passenger_count", F.col("passenger_count").cast("bigint")).withColumnRenamed("airport_fee", "Airport_fee")
     .withColumn("VendorID", F.col("VendorID").cast("string")).withColumnRenamed("VendorID", "vendorid")
     .drop("extra").withColumn("note", F.lit("x")).write.parquet(f"{base}/yellow_2022_01.parquet"))
    trips(spark, _trip(1, 0)).limit(0).write.parquet(f"{base}/yellow_2022_02.parquet")
    stored = [("2021-12-10.08:00", "AvgTip", "99.0"), ("2021-12-10.08:00", "Loc7", "12%"), ("2021-12-12.08:00", "Loc7", "1%"),
              ("dashboard:refresh", "at", "noon")]
    spark.createDataFrame(stored, "hash_key string, field string, value string").write.parquet(f"{base}/serving_store.parquet")
    return base


def test_columns_that_differ_from_the_schema(spark, folder):
    rows = {(r.source_table, r.column): (r.found_name, r.found_type, r.status) for r in trip_jobs.validate_trip_columns(spark, folder).collect()}
    assert len(rows) == 3 * 19 + 1
    odd = {key: value for key, value in rows.items() if value[2] != "ok"}
    assert odd == {
        ("yellow_2022_01", "passenger_count"): ("passenger_count", "bigint", "type"),
        ("yellow_2022_01", "airport_fee"): ("Airport_fee", "double", "case"),
        ("yellow_2022_01", "VendorID"): ("vendorid", "string", "case_type"),
        ("yellow_2022_01", "extra"): (None, None, "missing"),
        ("yellow_2022_01", "note"): ("note", "string", "extra"),
    }


def _store(df) -> dict:
    rows = df.collect()
    found = {(r.hash_key, r.field): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_published_hours_keep_or_lose_old_fields(spark, folder):
    first, second = "2021-12-10.08:00", "2021-12-11.09:00"
    kept, clean = _store(serving.publish_hourly_records(spark, folder)), _store(serving.republish_hourly_records_clean(spark, folder))
    assert {f: v for (k, f), v in kept.items() if k == first and f != "Loc5"} == {
        "Hour": first, "AvgTip": "2.0", "StdDevTip": "1.0", "MostPopularPayment": "1", "Loc7": "12%"}
    assert {f: v for (k, f), v in kept.items() if k == second and f != "Loc9"} == {
        "Hour": second, "AvgTip": "0.0", "StdDevTip": "0.0", "MostPopularPayment": "2"}
    assert kept[first, "Loc5"] == kept[second, "Loc9"]  # each the whole hour
    assert kept["2021-12-12.08:00", "Loc7"] == "1%" and kept["dashboard:refresh", "at"] == "noon"
    assert clean == {key: value for key, value in kept.items() if key != (first, "Loc7")}


def test_cleaning_flow_keeps_what_each_report_reads(spark, folder):
    rows = {r.staged_table: r for r in serving.upstream_cleaning_flow(spark, folder).collect()}
    assert {name: (r.rows_in, r.rows_out) for name, r in rows.items()} == {
        "tip_input": (6, 1), "hourly_input": (6, 3), "destination_input": (6, 4)}
    assert [r.tip_amount for r in spark.read.parquet(rows["tip_input"].path).collect()] == [3.0]
