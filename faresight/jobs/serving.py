"""Jobs that turn reports into files and serving records and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.config import DEFAULT_PERIOD, Profile, monthly_table_names
from faresight.jobs import _inputs
from faresight.operators.prepare import destination_input, hourly_input, stage_table, tip_input
from faresight.plans import daily, hourly, monthly
from faresight.plans.pipeline import RunLayout, incremental_month_refresh as _incremental
from faresight.plans.pipeline import daily_spec, monthly_spec, refresh_all_reports as _refresh_all
from faresight.plans.pipeline import replace_month_file as _replace_month
from faresight.plans.pipeline import run_report, upstream_cleaning_flow as _upstream
from faresight.plans.summaries import keep_summaries, reports_from_summaries, stage_reports
from faresight.sinks.changes import ChangePublisher
from faresight.sinks.csv import csv_lines, write_sorted_csv
from faresight.sinks.records import daily_records, hourly_records, monthly_records
from faresight.sinks.store import VersionedStore, audit
from faresight.sources.trips import ingest_monthly_trips, read_merged_trips, read_monthly_file, read_trips


# --- reports as DataFrames --------------------------------------------------

def _monthly(spark: SparkSession, folder: str, profile: Profile) -> DataFrame:
    return monthly.monthly_tip_report(tip_input(_inputs.trips(spark, folder)), profile)


def _hourly(spark: SparkSession, folder: str, profile: Profile) -> DataFrame:
    staged = hourly_input(_inputs.trips(spark, folder))
    if profile == Profile.CORE:
        return hourly.hourly_activity_report(staged, profile)
    return hourly.hourly_activity_report_sql(spark, staged)


def _daily(spark: SparkSession, folder: str, profile: Profile) -> DataFrame:
    return daily.daily_destinations_report(destination_input(_inputs.trips(spark, folder)),
                                           _inputs.zone_lookup(spark, folder), profile)


# --- serving records ----------------------------------------------------------

def monthly_kv_records(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_records(_monthly(spark, folder, Profile.CORE))


def monthly_kv_records_sql(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_records(_monthly(spark, folder, Profile.SQL), full_precision=True)


def hourly_kv_records(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_records(_hourly(spark, folder, Profile.CORE))


def hourly_kv_records_sql(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_records(_hourly(spark, folder, Profile.SQL))


def daily_kv_records(spark: SparkSession, folder: str) -> DataFrame:
    return daily_records(_daily(spark, folder, Profile.CORE))


def daily_kv_records_sql(spark: SparkSession, folder: str) -> DataFrame:
    return daily_records(_daily(spark, folder, Profile.SQL))


# --- CSV files ----------------------------------------------------------------

def _lines(spark: SparkSession, job: str, report: DataFrame, order) -> DataFrame:
    layout = _inputs.run_layout(spark, job)
    path = layout.csv(job)
    write_sorted_csv(report, path, order)
    return csv_lines(spark, path)


def monthly_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, "monthly_csv", _monthly(spark, folder, Profile.CORE), monthly.report_order())


def monthly_csv_lines_sql(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, "monthly_csv_sql", _monthly(spark, folder, Profile.SQL), monthly.report_order())


def hourly_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, "hourly_csv", _hourly(spark, folder, Profile.CORE), ["hour"])


def hourly_csv_lines_sql(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, "hourly_csv_sql", _hourly(spark, folder, Profile.SQL), ["hour"])


def daily_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, "daily_csv", _daily(spark, folder, Profile.CORE), ["day"])


def daily_csv_lines_sql(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, "daily_csv_sql", _daily(spark, folder, Profile.SQL), ["day"])


# --- publishing -----------------------------------------------------------------

def _publish(spark: SparkSession, folder: str, job: str, records: DataFrame, *, replace: bool = False) -> DataFrame:
    """Materialise the records once, then publish them as store version 1."""
    layout = _inputs.run_layout(spark, job)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, folder))
    records = stage_table(spark, records, f"{layout.root}/records")
    return store.publish_step(records, 1, replace=replace)


def publish_monthly_records(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting the monthly records field by field."""
    return _publish(spark, folder, "publish_monthly", monthly_kv_records(spark, folder))


def publish_hourly_records(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting the hourly records; stale zone fields stay."""
    return _publish(spark, folder, "publish_hourly", hourly_kv_records(spark, folder))


def publish_daily_records(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, "publish_daily", daily_kv_records(spark, folder))


def republish_hourly_records_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The store after replacing every republished hour whole."""
    return _publish(spark, folder, "republish_hourly", hourly_kv_records(spark, folder), replace=True)


# --- end-to-end runs --------------------------------------------------------------

def refresh_all_reports(spark: SparkSession, folder: str, *, force: bool = False, paths: bool = False,
                        client_factory=None) -> DataFrame:
    """Ingest, stage, build the three default reports, write their files and
    publish their records, also to a live store if ``client_factory`` opens clients
    of one; one summary row per report, with the CSV file's folder if ``paths``."""
    return _refresh_all(spark, _inputs.run_layout(spark, "refresh_all_reports"), _inputs.trip_sources(folder),
                        _inputs.zone_lookup(spark, folder), _inputs.store_snapshot(spark, folder), force=force,
                        client_factory=client_factory).select("report", "csv_rows", "records", *(["csv_path"] if paths else []))


def incremental_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly and daily reports from all but the last month, then
    merge the last month's file and refresh only what its drop-offs touch."""
    names = monthly_table_names(DEFAULT_PERIOD)
    sources = _inputs.trip_sources(folder)
    earlier = {n: sources[n] for n in names[:-1]}
    arriving = {n: sources[n] for n in names[-1:]}
    layout: RunLayout = _inputs.run_layout(spark, "incremental_month_refresh")
    lookup = _inputs.zone_lookup(spark, folder)
    trips = ingest_monthly_trips(spark, earlier, layout.merged)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, folder))
    run_report(spark, layout, monthly_spec(), trips, store=store)
    run_report(spark, layout, daily_spec(lookup), trips, store=store)
    return _incremental(spark, layout, arriving, lookup)


def replace_month_file(spark: SparkSession, folder: str) -> DataFrame:
    """Build the reports from all months, then replace the middle month's file by one
    without repeated rows.  Returns each day's busiest destinations afterwards."""
    sources = _inputs.trip_sources(folder)
    corrected = sorted(sources)[len(sources) // 2]
    layout, lookup = _inputs.run_layout(spark, "replace_month_file"), _inputs.zone_lookup(spark, folder)
    trips = ingest_monthly_trips(spark, sources, layout.merged)
    store = VersionedStore(spark, layout.store)
    store.initialise(_inputs.store_snapshot(spark, folder))
    run_report(spark, layout, monthly_spec(), trips, store=store)
    run_report(spark, layout, daily_spec(lookup), trips, store=store)
    _replace_month(spark, layout, corrected, read_monthly_file(spark, corrected, sources[corrected]).dropDuplicates(), lookup)
    return daily.top_destinations_per_day(destination_input(read_merged_trips(spark, layout.merged)), lookup)


_REPORT_PARTS = {"monthly": (monthly_records, monthly.report_order), "hourly": (hourly_records, lambda: ["hour"]),
                 "daily": (daily_records, lambda: ["day"])}


def refresh_from_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the monthly files one after the other, and build the reports from the
    summaries alone.  Returns the records of all three reports."""
    layout = _inputs.run_layout(spark, "refresh_from_summaries")
    kept, lookup = f"{layout.root}/summaries", _inputs.zone_lookup(spark, folder)
    for source, path in _inputs.trip_sources(folder).items():
        keep_summaries(spark, kept, source, read_monthly_file(spark, source, path))
    reports = stage_reports(spark, layout.root, reports_from_summaries(spark, kept, lookup))
    records = []
    for name, (as_records, order) in _REPORT_PARTS.items():
        write_sorted_csv(reports[name], layout.csv(name), order())
        records.append(as_records(reports[name]))
    return records[0].unionByName(records[1]).unionByName(records[2])


def publish_changed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the records of all but the last month; once its file has arrived, send
    only what changed.  Returns the changes with old and new values."""
    sources = _inputs.trip_sources(folder)
    layout, lookup = _inputs.run_layout(spark, "publish_changed_records"), _inputs.zone_lookup(spark, folder)
    store = VersionedStore(spark, layout.store)
    publisher = ChangePublisher(spark, f"{layout.root}/published", store.apply)

    def records(names: list[str]) -> DataFrame:
        trips = read_trips(spark, {n: sources[n] for n in names})
        reports = {"monthly": monthly.monthly_tip_report(tip_input(trips)), "hourly": hourly.hourly_activity_report(hourly_input(trips)),
                   "daily": daily.daily_destinations_report(destination_input(trips), lookup)}
        parts = [_REPORT_PARTS[name][0](report) for name, report in stage_reports(spark, f"{layout.root}/{len(names)}", reports).items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    names = monthly_table_names(DEFAULT_PERIOD)
    publisher.publish(records(names[:-1]))
    return publisher.publish(records(names))


def forced_report_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all reports from all but the last month; once its file has arrived,
    force a rebuild in the same run folder.  Returns the serving store after that."""
    names = monthly_table_names(DEFAULT_PERIOD)
    sources = _inputs.trip_sources(folder)
    layout = _inputs.run_layout(spark, "forced_report_rebuild")
    lookup, snapshot = _inputs.zone_lookup(spark, folder), _inputs.store_snapshot(spark, folder)
    _refresh_all(spark, layout, {n: sources[n] for n in names[:-1]}, lookup, snapshot)
    _refresh_all(spark, layout, sources, lookup, snapshot, force=True)
    return VersionedStore(spark, layout.store).read()


def serving_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the serving store that are missing, outdated or in no current report."""
    records = (monthly_kv_records(spark, folder).unionByName(hourly_kv_records(spark, folder))
               .unionByName(daily_kv_records(spark, folder)))
    layout = _inputs.run_layout(spark, "serving_store_audit")
    # Written anew each time: an audit is about the reports as they are now.
    return audit(_inputs.store_snapshot(spark, folder), stage_table(spark, records, f"{layout.root}/records", force=True))


def upstream_cleaning_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the monthly files and stage the three report inputs."""
    return _upstream(spark, _inputs.run_layout(spark, "upstream_cleaning_flow"), _inputs.trip_sources(folder))
