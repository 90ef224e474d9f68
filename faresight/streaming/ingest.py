"""Streaming ingest: monthly trip files land in a folder and are appended to
the merged trip table exactly once.

A file stream source over the landing pattern tracks which files arrived (its
offsets live in the checkpoint, so a restart resumes with the files not yet
committed).  The stream has one row per file, its path, and opens no file, so
files of differing schemas can share it and its cost doesn't grow with the trips.
A month may come as a folder of many files, so ``foreachBatch`` works on several
files at a time.  For every arrived file it:

1. reads it on its own and checks its schema (required columns and type
   families);
2. writes an accepted file's reconciled rows into a hidden staging folder of
   the merged table and renames that folder into place as the file's
   partition ``source_table=<name>``; the rename is the commit, so a stopped
   write never shows up as a partial partition and a replayed batch finds the
   partition present and skips it;
3. records a rejected file, with its problems, in the rejections table the
   same way; its rows are never appended.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.sources.trips import (SOURCE_COLUMN, TRIP_SCHEMA, check_trip_schema, merged_partition_path,
                                     read_merged_trips, reconcile)
from faresight.workspace import is_complete, path_exists

# What Spark tells of any file; the content isn't read unless it is selected.
_ARRIVAL_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Monthly files may keep their timestamps, so none is too old to be ingested.
_MAX_FILE_AGE = "36500d"

# Files whose Spark jobs run side by side; each file alone rarely fills a cluster.
FILES_AT_ONCE = 16

# Files that one micro-batch of the ingest takes; their names pass through the driver.
FILES_PER_BATCH = 1000

# Micro-batches in which a run reads the merged table.  Each one updates the results,
# at a cost that hardly depends on its rows.
STEPS_PER_RUN = 3

REJECTION_SCHEMA = "source_table string, path string, problems string"


def source_name(path: str) -> str:
    """``.../yellow_2022_01.parquet`` -> ``yellow_2022_01``."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def partition_name(path: str) -> str:
    """A name for one file's partition; files of equal name in different
    folders are different files."""
    return f"{source_name(path)}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def _commit_folder(spark: SparkSession, df: DataFrame, root: str, final: str) -> None:
    """Write ``df`` to a hidden staging folder under ``root``, then rename it to ``final``."""
    if is_complete(spark, final):
        return
    staging = f"{root.rstrip('/')}/_incoming/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staging)
    if not path_exists(spark, final):
        _rename(spark, staging, final)


def ingest_file(spark: SparkSession, path: str, target: str, rejections: str) -> bool:
    """Append one arrived file to the merged table (or record its rejection)."""
    name = source_name(path)
    partition = merged_partition_path(target, partition_name(path))
    if is_complete(spark, partition):
        return True
    raw = spark.read.parquet(path)
    check = check_trip_schema(name, raw.schema)
    if check.ok:
        _commit_folder(spark, reconcile(raw), target, partition)
        return True
    record = spark.createDataFrame([(name, path, "; ".join(check.problems))], REJECTION_SCHEMA)
    _commit_folder(spark, record, rejections, f"{rejections.rstrip('/')}/file={partition_name(path)}")
    return False


def arrived_files(batch: DataFrame) -> list[str]:
    """Paths of the files in one micro-batch (metadata only; at most
    ``maxFilesPerTrigger`` names), without the escapes of a URI."""
    return sorted(unquote(r[0]) for r in batch.select("path").distinct().collect())


def start_ingest_stream(spark: SparkSession, landing: str, target: str, rejections: str, checkpoint: str, *,
                        available_now: bool = True, files_per_trigger: int = FILES_PER_BATCH):
    """Start the ingest query over the landing pattern (a folder or glob)."""

    def batch(df: DataFrame, epoch_id: int) -> None:
        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:  # list() raises what a file's job raised
            list(pool.map(lambda path: ingest_file(df.sparkSession, path, target, rejections), arrived_files(df)))

    stream = (spark.readStream.format("binaryFile").schema(_ARRIVAL_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", _MAX_FILE_AGE)
              .load(landing).select(F.col("_metadata.file_path").alias("path")))
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def files_per_step(spark: SparkSession, target: str, steps: int = STEPS_PER_RUN) -> int:
    """Files per micro-batch with which the merged table is read in at most ``steps``."""
    return max(1, -(-len(read_merged_trips(spark, target).inputFiles()) // steps))


def rejected_files(spark: SparkSession, rejections: str) -> DataFrame:
    if not path_exists(spark, rejections):
        return spark.createDataFrame([], REJECTION_SCHEMA)
    return spark.read.schema(REJECTION_SCHEMA).parquet(rejections).select("source_table", "path", "problems")


def merged_trip_stream(spark: SparkSession, target: str, files_per_trigger: int | None = None) -> DataFrame:
    """The merged trip table as a stream of its committed partitions."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(target).select(*TRIP_SCHEMA.fieldNames())


__all__ = ["source_name", "ingest_file", "arrived_files", "start_ingest_stream", "files_per_step", "rejected_files",
           "merged_trip_stream", "read_merged_trips", "REJECTION_SCHEMA"]
