"""End-to-end runs: ingest, stage, report, write files, publish records.

A run keeps everything it writes under one root folder (``RunLayout``).
Every step writes a complete table or file and is skipped on a restart when
its output is already complete, so a stopped run resumes where it stopped
and a rerun with unchanged input changes nothing.

Each report is materialised once as a small Parquet table and both sinks,
the CSV file and the serving records, read that table, so the file and the
store always carry the same numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import DEFAULT_PERIOD, Profile, StudyPeriod
from faresight.functions.keys import day_label, day_of, padded_month
from faresight.operators.prepare import destination_input, hourly_input, stage_table, tip_input
from faresight.plans import daily, hourly, monthly
from faresight.sinks.changes import ChangePublisher, send_with_client
from faresight.sinks.csv import write_sorted_csv
from faresight.sinks.records import daily_records, hourly_records, monthly_records
from faresight.sinks.store import VersionedStore
from faresight.sources.trips import ingest_monthly_trips, read_merged_trips, reconcile, replace_month
from faresight.sources.zones import ZoneLookup
from faresight.workspace import is_complete, list_subdirs


@dataclass(frozen=True)
class RunLayout:
    """Where one run writes its tables.  The serving store may lie elsewhere."""

    root: str
    store_root: str | None = None

    @property
    def merged(self) -> str:
        return f"{self.root}/merged_trips"

    def staged(self, name: str) -> str:
        return f"{self.root}/staged/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def csv(self, name: str) -> str:
        return f"{self.root}/csv/{name}"

    @property
    def store(self) -> str:
        return self.store_root or f"{self.root}/serving_store"


@dataclass(frozen=True)
class ReportSpec:
    """How to build, order and publish one report."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    stage: Callable[[DataFrame], DataFrame]
    order: Callable[[], Sequence[Column]]
    records: Callable[[DataFrame], DataFrame]


def monthly_spec(profile: Profile = Profile.CORE, period: StudyPeriod = DEFAULT_PERIOD) -> ReportSpec:
    return ReportSpec(
        name="monthly" if profile == Profile.CORE else "monthly_sql",
        build=lambda staged: monthly.monthly_tip_report(staged, profile),
        stage=lambda trips: tip_input(trips, period),
        order=monthly.report_order,
        records=(monthly_records if profile == Profile.CORE
                 else lambda r: monthly_records(r, full_precision=True)))


def hourly_spec(profile: Profile = Profile.CORE, period: StudyPeriod = DEFAULT_PERIOD) -> ReportSpec:
    return ReportSpec(
        name="hourly" if profile == Profile.CORE else "hourly_sql",
        build=(lambda staged: hourly.hourly_activity_report(staged, profile)) if profile == Profile.CORE
        else (lambda staged: hourly.hourly_activity_report_sql(staged.sparkSession, staged)),
        stage=lambda trips: hourly_input(trips, period),
        order=lambda: [F.col("hour")],
        records=hourly_records)


def daily_spec(lookup: ZoneLookup, profile: Profile = Profile.CORE,
               period: StudyPeriod = DEFAULT_PERIOD) -> ReportSpec:
    return ReportSpec(
        name="daily" if profile == Profile.CORE else "daily_sql",
        build=lambda staged: daily.daily_destinations_report(staged, lookup, profile),
        stage=lambda trips: destination_input(trips, period),
        order=lambda: [F.col("day")],
        records=daily_records)


@dataclass(frozen=True)
class ReportRun:
    name: str
    report: DataFrame
    csv_path: str
    records: DataFrame
    store: DataFrame | None


def run_report(spark: SparkSession, layout: RunLayout, spec: ReportSpec, trips: DataFrame, *,
               store: VersionedStore | None = None, store_version: int | None = None,
               force: bool = False) -> ReportRun:
    """Stage the input, materialise the report, write its CSV file and
    publish its records; each step is skipped when already complete."""
    staged = stage_table(spark, spec.stage(trips), layout.staged(spec.name), force=force)
    report = stage_table(spark, spec.build(staged), layout.report(spec.name), force=force)
    if force and _numbered(spark, layout, spec.name):  # later refreshes start from here
        stage_table(spark, report, layout.report(f"{spec.name}@{_refreshed(spark, layout, spec.name, 'rebuilt')[1]}"), force=True)
    csv_path = layout.csv(spec.name)
    if force or not is_complete(spark, csv_path):
        write_sorted_csv(report, csv_path, spec.order())
    records = spec.records(report)
    published = None
    if store is not None:
        # A rebuilt report must reach the store even if its step was published before.
        published = (store.publish(records) if store_version is None or force
                     else store.publish_step(records, store_version))
    return ReportRun(spec.name, report.orderBy(*spec.order()), csv_path, records, published)


def refresh_all_reports(spark: SparkSession, layout: RunLayout, sources: Mapping[str, str],
                        lookup: ZoneLookup, store_snapshot: DataFrame,
                        period: StudyPeriod = DEFAULT_PERIOD, *, force: bool = False,
                        client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Ingest, then the monthly, hourly and daily reports with all their
    steps.  Returns ``(report, csv_rows, records, csv_path)`` per report.

    With ``client_factory``, the records also go to the live key-value store that its
    clients are connected to.  Only fields that the store hasn't confirmed are sent.

    Store versions are fixed per step (0 snapshot, 1 monthly, 2 hourly,
    3 daily), so a restart republishes nothing twice.  ``force`` rebuilds all
    tables and publishes the results as new versions."""
    trips = ingest_monthly_trips(spark, sources, layout.merged, force=force)
    store = VersionedStore(spark, layout.store)
    if 0 not in store.versions():
        store.initialise(store_snapshot)
    specs = [("monthly", monthly_spec(Profile.CORE, period)),
             ("hourly", hourly_spec(Profile.CORE, period)),
             ("daily", daily_spec(lookup, Profile.CORE, period))]
    rows = []
    for version, (label, spec) in enumerate(specs, start=1):
        run = run_report(spark, layout, spec, trips, store=store, store_version=version, force=force)
        if client_factory is not None:
            live = ChangePublisher(spark, f"{layout.root}/live/{label}", lambda changes: send_with_client(changes, client_factory))
            live.publish(run.records)
        rows.append((label, run.report.count(), run.records.count(), run.csv_path))
    return spark.createDataFrame(rows, "report string, csv_rows bigint, records bigint, csv_path string")


# ---------------------------------------------------------------------------
# incremental refresh


def _numbered(spark: SparkSession, layout: RunLayout, name: str) -> list[tuple[int, str]]:
    """The numbers and tags of a report's refreshed states."""
    found = [d.split("@", 1)[1].split("-", 1) for d in list_subdirs(spark, f"{layout.root}/reports")
             if d.startswith(f"{name}@") and is_complete(spark, layout.report(d))]
    return sorted((int(number), own) for number, own in found)


def _refreshed(spark: SparkSession, layout: RunLayout, name: str, tag: str) -> tuple[str, str]:
    """The report to start from, and a name for its next state: refreshes are
    numbered, and one that is repeated gets the same names again."""
    earlier = _numbered(spark, layout, name)
    if earlier and earlier[-1][1] == tag:
        earlier.pop()
    base = f"{name}@{earlier[-1][0]:04d}-{earlier[-1][1]}" if earlier else name
    return base, f"{(earlier[-1][0] if earlier else 0) + 1:04d}-{tag}"


def incremental_month_refresh(spark: SparkSession, layout: RunLayout, new_sources: Mapping[str, str],
                              lookup: ZoneLookup, period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Merge newly arrived monthly files into the run's merged trip table and
    refresh only the months and days their drop-offs touch.

    The monthly and daily reports of ``layout`` must exist; a refresh starts
    from the one before it, forced rebuilds included.  A file already merged
    completely is not merged again.  Returns the monthly report afterwards."""
    ingest_monthly_trips(spark, new_sources, layout.merged)
    new_trips = read_merged_trips(spark, layout.merged, with_source=True).where(
        F.col("source_table").isin(list(new_sources)))
    return _refresh_days(spark, layout, _touched_days(new_trips, period), lookup, "-".join(sorted(new_sources)), period)


def replace_month_file(spark: SparkSession, layout: RunLayout, source: str, corrected: DataFrame, lookup: ZoneLookup,
                       period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Let a corrected file take the place of ``source`` in the merged trip table, and
    refresh the months and days with drop-offs in the old file or the new one.

    The days are written down before the table changes.  A run that is repeated
    after a stop includes those of earlier replacements, so it also mends days that
    only the old file had.  Returns the monthly report afterwards."""
    old = read_merged_trips(spark, layout.merged, with_source=True).where(F.col("source_table") == source)
    notes = f"{layout.root}/replaced_days/{source}"
    earlier = [d for d in list_subdirs(spark, notes) if is_complete(spark, f"{notes}/{d}")]
    days = _touched_days(old, period).unionByName(_touched_days(reconcile(corrected), period))
    for d in earlier:
        days = days.unionByName(spark.read.schema("_d date").parquet(f"{notes}/{d}"))
    days = stage_table(spark, days.distinct(), f"{notes}/{len(earlier) + 1:04d}")
    replace_month(spark, layout.merged, source, corrected)
    return _refresh_days(spark, layout, days, lookup, f"{source}-replaced-{len(earlier) + 1:04d}", period)


def _touched_days(trips: DataFrame, period: StudyPeriod) -> DataFrame:
    dropoff = F.col("tpep_dropoff_datetime")
    return trips.where(period.contains(dropoff)).select(day_of(dropoff).alias("_d")).distinct()


def _refresh_days(spark: SparkSession, layout: RunLayout, days: DataFrame, lookup: ZoneLookup, tag: str,
                  period: StudyPeriod) -> DataFrame:
    """Recompute the reports of ``days`` and their months from the merged table.

    Only trips of those days and months are read; the reports replace just these
    rows (as new complete versions), the CSV files are rewritten and the changed
    records upserted.  ``days`` holds calendar days of the study period, so their
    number is bounded and broadcasting them is safe."""
    trips = read_merged_trips(spark, layout.merged)
    dropoff = F.col("tpep_dropoff_datetime")
    # Whole months around the days: a plain range that reaches the scan.
    first, last = days.agg(F.min(F.trunc("_d", "month")), F.max(F.last_day("_d"))).first()
    if first is not None:
        trips = trips.where((dropoff >= F.lit(first).cast("timestamp_ntz"))
                            & (dropoff < F.lit(last + timedelta(days=1)).cast("timestamp_ntz")))
    months = days.select(F.year("_d").alias("_y"), F.month("_d").alias("_m")).distinct()
    store = VersionedStore(spark, layout.store)

    def refresh(spec: ReportSpec, changed: DataFrame, keys: DataFrame) -> DataFrame:
        base, number = _refreshed(spark, layout, spec.name, tag)
        new = stage_table(spark, spec.build(changed), layout.report(f"{spec.name}-changed@{number}"))
        kept = spark.read.parquet(layout.report(base)).join(F.broadcast(keys), keys.columns, "left_anti")
        report = stage_table(spark, kept.unionByName(new), layout.report(f"{spec.name}@{number}"))
        write_sorted_csv(report, layout.csv(spec.name), spec.order())
        store.publish(spec.records(new))
        return report

    m_spec, d_spec = monthly_spec(Profile.CORE, period), daily_spec(lookup, Profile.CORE, period)
    m_input = tip_input(trips, period).join(
        F.broadcast(months), (F.year(dropoff) == F.col("_y")) & (F.month(dropoff) == F.col("_m")), "left_semi")
    report = refresh(m_spec, m_input, months.select(F.col("_y").alias("year"), padded_month("_m").alias("month")))
    d_input = destination_input(trips, period).join(F.broadcast(days), day_of(dropoff) == F.col("_d"), "left_semi")
    refresh(d_spec, d_input, days.select(day_label("_d").alias("day")))
    return report.orderBy(*m_spec.order())


# ---------------------------------------------------------------------------
# upstream preparation


def upstream_cleaning_flow(spark: SparkSession, layout: RunLayout, sources: Mapping[str, str],
                           period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The preparation that runs before the reports: merge the monthly files
    into one trip table, then filter and narrow it into the three staged
    report inputs.  Returns one row per staged input with the rows read and
    kept."""
    trips = ingest_monthly_trips(spark, sources, layout.merged)
    rows_in = trips.count()
    out = []
    for name, prepare in (("tip_input", lambda t: tip_input(t, period)),
                          ("hourly_input", lambda t: hourly_input(t, period)),
                          ("destination_input", lambda t: destination_input(t, period))):
        staged = stage_table(spark, prepare(trips), layout.staged(name))
        out.append((name, layout.staged(name), rows_in, staged.count()))
    return spark.createDataFrame(out, "staged_table string, path string, rows_in bigint, rows_out bigint")


__all__ = ["RunLayout", "ReportSpec", "ReportRun", "monthly_spec", "hourly_spec", "daily_spec", "run_report",
           "refresh_all_reports", "incremental_month_refresh", "replace_month_file",
           "upstream_cleaning_flow"]
