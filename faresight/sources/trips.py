"""Monthly trip files: schema checks, reconciliation and the merged trip table.

The raw feed comes as one Parquet file (or folder) per month, and the months
do not share one schema: a column may change case (``Airport_fee``) or type
(``passenger_count`` as bigint).  Parquet readers cannot read an int64 column
as double, so every file is read on its own, its columns matched to the
canonical trip schema by name ignoring case and cast, and the files are then
unioned by name.  Column pruning and filters still reach each file's scan.

The merged trip table keeps one partition folder per source file
(``source_table=<name>``), each written whole with its own ``_SUCCESS``
marker.  A manifest names the folders that make up the table.  It is written
last, as a new version, so a table changes in one step: readers see it as it was
before an ingest or replacement, or as it is afterwards, and never a part.  A
table that a stream appends to has no manifest; its complete partitions count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.config import DEFAULT_PERIOD, MONTHLY_TABLE_PREFIX, StudyPeriod, monthly_table_names
from faresight.workspace import SUCCESS_MARKER, is_complete, list_subdirs

# The nineteen trip columns and their canonical Spark types.
TRIP_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]
TRIP_COLUMN_NAMES: list[str] = [name for name, _ in TRIP_COLUMNS]
_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp_ntz": T.TimestampNTZType()}
TRIP_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in TRIP_COLUMNS])

# Columns the reports read; a file lacking one, or holding it with another
# type family, is rejected whole.
REQUIRED_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
REQUIRED_NUMERIC_COLUMNS = ("passenger_count", "PULocationID", "DOLocationID", "payment_type",
                            "fare_amount", "tip_amount", "tolls_amount", "total_amount")

SOURCE_COLUMN = "source_table"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


class TripSchemaError(ValueError):
    """A monthly file cannot be reconciled with the trip schema."""


def monthly_sources(folder: str, names: Sequence[str] | None = None,
                    period: StudyPeriod = DEFAULT_PERIOD,
                    prefix: str = MONTHLY_TABLE_PREFIX) -> dict[str, str]:
    """Map each monthly table name to its Parquet path inside ``folder``.

    By default the names are the months of the study period
    (``yellow_2021_12`` ...)."""
    names = list(names) if names is not None else monthly_table_names(period, prefix)
    base = folder.rstrip("/")
    return {name: f"{base}/{name}.parquet" for name in names}


def _family_ok(name: str, dtype: T.DataType) -> bool:
    if name in REQUIRED_TIME_COLUMNS:
        return isinstance(dtype, _TIMES)
    if name in REQUIRED_NUMERIC_COLUMNS:
        return isinstance(dtype, _NUMERIC)
    return True


def match_columns(schema: T.StructType) -> dict[str, T.StructField]:
    """Canonical column name -> the file's field with that name ignoring case."""
    by_lower = {}
    for field in schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    return {name: by_lower[name.lower()] for name in TRIP_COLUMN_NAMES if name.lower() in by_lower}


@dataclass(frozen=True)
class SchemaCheck:
    source: str
    problems: tuple[str, ...]

    @property
    def ok(self) -> bool:
        return not self.problems


def check_trip_schema(source: str, schema: T.StructType) -> SchemaCheck:
    """Report required columns that are missing or of the wrong type family."""
    found = match_columns(schema)
    problems = []
    for name in REQUIRED_TIME_COLUMNS + REQUIRED_NUMERIC_COLUMNS:
        field = found.get(name)
        if field is None:
            problems.append(f"missing column {name}")
        elif not _family_ok(name, field.dataType):
            problems.append(f"column {name} has type {field.dataType.simpleString()}")
    return SchemaCheck(source, tuple(problems))


def reconcile(df: DataFrame) -> DataFrame:
    """Select the nineteen trip columns by name ignoring case, cast to the
    canonical types; an optional column the file lacks becomes NULL.  The
    projection is SQL text, analysed in one call."""
    found = match_columns(df.schema)
    cols = []
    for name, dtype in TRIP_COLUMNS:
        field = found.get(name)
        if field is None:
            cols.append(f"CAST(NULL AS {dtype}) AS `{name}`")
        elif field.dataType.simpleString() == dtype:
            cols.append(f"`{field.name}` AS `{name}`")
        else:
            cols.append(f"CAST(`{field.name}` AS {dtype}) AS `{name}`")
    return df.selectExpr(*cols)


def read_monthly_file(spark: SparkSession, source: str, path: str) -> DataFrame:
    """One monthly file, checked and reconciled; raises ``TripSchemaError``."""
    raw = spark.read.parquet(path)
    check = check_trip_schema(source, raw.schema)
    if not check.ok:
        raise TripSchemaError(f"{source}: " + "; ".join(check.problems))
    return reconcile(raw)


def read_trips(spark: SparkSession, sources: Mapping[str, str], *, with_source: bool = False) -> DataFrame:
    """All monthly files as one trip table, repeats kept.

    Every file is checked before any is read, so a bad file fails the whole
    read.  ``with_source`` adds ``source_table``, the file's name."""
    frames = []
    for source, path in sources.items():
        df = read_monthly_file(spark, source, path)
        if with_source:
            df = df.withColumn(SOURCE_COLUMN, F.lit(source))
        frames.append(df)
    if not frames:
        raise ValueError("no monthly trip sources given")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def validate_trip_columns(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Per file and expected column: the name and type found and a status of
    ``ok``, ``case``, ``type``, ``case_type``, ``missing``; plus one ``extra``
    row per column the trip schema does not know.  Reads only file footers."""
    rows = []
    for source, path in sources.items():
        schema = spark.read.parquet(path).schema
        found = match_columns(schema)
        matched = set()
        for name, dtype in TRIP_COLUMNS:
            field = found.get(name)
            if field is None:
                rows.append((source, name, None, None, "missing"))
                continue
            matched.add(field.name)
            found_type = field.dataType.simpleString()
            type_ok = found_type == dtype or (dtype == "timestamp_ntz" and isinstance(field.dataType, _TIMES))
            name_ok = field.name == name
            status = ("ok" if type_ok else "type") if name_ok else ("case" if type_ok else "case_type")
            rows.append((source, name, field.name, found_type, status))
        for field in schema.fields:
            if field.name not in matched:
                rows.append((source, field.name, field.name, field.dataType.simpleString(), "extra"))
    schema = "source_table string, column string, found_name string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# merged trip table


def merged_partition_path(target: str, source: str) -> str:
    return f"{target.rstrip('/')}/{SOURCE_COLUMN}={source}"


def write_source_partition(df: DataFrame, path: str) -> None:
    """Write one file's reconciled rows, replacing what an earlier run left there."""
    df.drop(SOURCE_COLUMN).write.mode("overwrite").parquet(path)


_MANIFEST = "_manifest"  # readers of the folder skip names with an underscore


def _manifest_versions(spark: SparkSession, target: str) -> list[int]:
    root = f"{target.rstrip('/')}/{_MANIFEST}"
    return sorted(int(d[2:]) for d in list_subdirs(spark, root) if d.startswith("v=") and is_complete(spark, f"{root}/{d}"))


def merged_files(spark: SparkSession, target: str) -> dict[str, str] | None:
    """The folder of each source file in the merged table, by its manifest; None without one."""
    versions = _manifest_versions(spark, target)
    if not versions:
        return None
    rows = spark.read.schema("source string, folder string").parquet(f"{target.rstrip('/')}/{_MANIFEST}/v={versions[-1]:06d}")
    return {r["source"]: f"{target.rstrip('/')}/{r['folder']}" for r in rows.collect()}  # a row per monthly file


def _write_manifest(spark: SparkSession, target: str, files: Mapping[str, str]) -> None:
    """Make ``files`` the table, in one step."""
    root, version = target.rstrip("/"), (_manifest_versions(spark, target) or [0])[-1] + 1
    rows = [(source, path.removeprefix(f"{root}/")) for source, path in files.items()]
    (spark.createDataFrame(rows, "source string, folder string").coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/{_MANIFEST}/v={version:06d}"))


def ingested_sources(spark: SparkSession, target: str) -> dict[str, str]:
    """The sources in the merged table and their folders."""
    files = merged_files(spark, target)
    if files is not None:
        return files
    prefix = f"{SOURCE_COLUMN}="
    return {d[len(prefix):]: f"{target.rstrip('/')}/{d}" for d in list_subdirs(spark, target)
            if d.startswith(prefix) and is_complete(spark, f"{target.rstrip('/')}/{d}")}


def read_merged_trips(spark: SparkSession, target: str, *, with_source: bool = False) -> DataFrame:
    """The merged trip table; empty before its first ingest is complete."""
    files = ingested_sources(spark, target)
    if not files:
        empty = spark.createDataFrame([], TRIP_SCHEMA)
        return empty.withColumn(SOURCE_COLUMN, F.lit(None).cast("string")) if with_source else empty
    if not with_source:
        return spark.read.schema(TRIP_SCHEMA).parquet(*files.values())
    parts = [spark.read.schema(TRIP_SCHEMA).parquet(path).withColumn(SOURCE_COLUMN, F.lit(source)) for source, path in files.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_monthly_trips(spark: SparkSession, sources: Mapping[str, str], target: str, *,
                         force: bool = False) -> DataFrame:
    """Check every file, then add each one's reconciled rows to the merged table
    at ``target``.

    Nothing is written when any file fails its check.  A file whose folder is
    already complete is not written again unless ``force``.  The table changes once
    all files are written, so after a stop it is what it was before, and a rerun
    finishes the work without doubling any file."""
    frames = {}
    problems = []
    for source, path in sources.items():
        raw = spark.read.parquet(path)
        check = check_trip_schema(source, raw.schema)
        if check.ok:
            frames[source] = reconcile(raw)
        else:
            problems.append(f"{source}: " + "; ".join(check.problems))
    if problems:
        raise TripSchemaError(" | ".join(problems))
    before = merged_files(spark, target)
    if before is None:  # until all files are written, the table stays as it is, or absent
        before = ingested_sources(spark, target)
        _write_manifest(spark, target, before)
    files = dict(before)
    for source, df in frames.items():
        path = files.get(source, merged_partition_path(target, source))
        if force and source in files:
            path = _replacement_path(spark, target, source)
        if force or not is_complete(spark, path):
            write_source_partition(df, path)
        files[source] = path
    if files != before:
        _write_manifest(spark, target, files)
    return read_merged_trips(spark, target)


def _replacement_path(spark: SparkSession, target: str, source: str) -> str:
    """A folder of its own for the next state of a file, which nothing reads before the manifest names it."""
    return f"{target.rstrip('/')}/_replaced/{source}-{_manifest_versions(spark, target)[-1] + 1:06d}"


def replace_month(spark: SparkSession, target: str, source: str, corrected: DataFrame) -> None:
    """Let ``corrected`` take the place of the rows that came from ``source``.

    All other rows stay, equal ones included.  After a stop, the table holds the old
    rows or the new ones."""
    files = merged_files(spark, target)
    if not files or source not in files:
        raise ValueError(f"{source} is not in the merged trip table")
    check = check_trip_schema(source, corrected.schema)
    if not check.ok:
        raise TripSchemaError(f"{source}: " + "; ".join(check.problems))
    path = _replacement_path(spark, target, source)
    write_source_partition(reconcile(corrected), path)
    _write_manifest(spark, target, {**files, source: path})


__all__ = [
    "TRIP_COLUMNS", "TRIP_COLUMN_NAMES", "TRIP_SCHEMA", "REQUIRED_TIME_COLUMNS",
    "REQUIRED_NUMERIC_COLUMNS", "SOURCE_COLUMN", "SUCCESS_MARKER", "TripSchemaError", "SchemaCheck",
    "monthly_sources", "match_columns", "check_trip_schema", "reconcile", "read_monthly_file",
    "read_trips", "validate_trip_columns", "merged_partition_path", "write_source_partition",
    "ingested_sources", "merged_files", "read_merged_trips", "ingest_monthly_trips", "replace_month",
]
