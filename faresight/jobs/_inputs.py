"""Folder layout the job entry points read.

A data folder holds the monthly trip files ``yellow_<yyyy>_<mm>.parquet``
for the months of the study period, the zone lookup ``taxi_zones.parquet``
(or a headerless ``taxi_zones.csv``) and a snapshot of the serving store
``serving_store.parquet``.  Jobs write their own tables into a fresh run
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.config import DEFAULT_PERIOD, StudyPeriod
from faresight.plans.pipeline import RunLayout
from faresight.sources.trips import monthly_sources, read_trips
from faresight.sources.zones import ZoneLookup, load_zone_lookup, read_zone_table
from faresight.workspace import new_run_dir, path_exists

ZONES_TABLE = "taxi_zones"
STORE_TABLE = "serving_store"

# Session setting: where jobs keep their tables from run to run.
RUN_DIR = "faresight.run.dir"


def trip_sources(folder: str, period: StudyPeriod = DEFAULT_PERIOD) -> dict[str, str]:
    return monthly_sources(folder, period=period)


def trips(spark: SparkSession, folder: str, *, with_source: bool = False) -> DataFrame:
    return read_trips(spark, trip_sources(folder), with_source=with_source)


def zones_path(spark: SparkSession, folder: str) -> str:
    base = folder.rstrip("/")
    parquet = f"{base}/{ZONES_TABLE}.parquet"
    csv = f"{base}/{ZONES_TABLE}.csv"
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def zone_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_zone_table(spark, zones_path(spark, folder))


def zone_lookup(spark: SparkSession, folder: str) -> ZoneLookup:
    return load_zone_lookup(zone_table(spark, folder))


def store_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{STORE_TABLE}.parquet")


def run_layout(spark: SparkSession, job: str) -> RunLayout:
    """A job's run folder: lasting under the folder that the session sets in
    ``faresight.run.dir``, where a rerun finds what is complete, else new."""
    lasting = spark.conf.get(RUN_DIR, None)
    return RunLayout(f"{lasting.rstrip('/')}/{job}" if lasting else new_run_dir(spark, job))
