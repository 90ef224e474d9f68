"""The taxi zone lookup: id -> borough, zone and display label.

The lookup is a text table of four string columns (``LocationID, Borough,
Zone, service_zone``) read without a header, so its header line shows up as
an ordinary row.  Loading keeps only rows whose id is decimal digits and
fails on a repeated id, so joining it can never multiply trips.

It is a small dimension.  Joins broadcast it only after its row count has
been checked against ``BROADCAST_MAX_ROWS``; a larger lookup is joined with
a regular shuffle join instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.functions.text import zone_label

ZONE_TEXT_SCHEMA = T.StructType([
    T.StructField("LocationID", T.StringType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# Largest lookup that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

_DIGITS = r"^[0-9]+$"


class ZoneLookupError(ValueError):
    """The zone lookup repeats an id."""


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw lookup, all text: a headerless CSV file or a Parquet table."""
    if path.lower().endswith((".csv", ".txt")):
        return spark.read.schema(ZONE_TEXT_SCHEMA).option("header", False).csv(path)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast("string") for f in ZONE_TEXT_SCHEMA.fields])


@dataclass(frozen=True)
class ZoneLookup:
    """Loaded lookup ``(LocationID bigint, Borough, Zone, label)``, its labels by the
    id's text ``(id_text, label)`` and its row count."""

    df: DataFrame
    labels: DataFrame
    rows: int

    @property
    def broadcastable(self) -> bool:
        return self.rows <= BROADCAST_MAX_ROWS


def numeric_zone_rows(raw: DataFrame) -> DataFrame:
    """Rows with a decimal id, typed, with their label; service_zone dropped."""
    return (raw.where(F.col("LocationID").rlike(_DIGITS))
            .select(F.col("LocationID").try_cast("bigint").alias("LocationID"), "Borough", "Zone",
                    zone_label("Borough", "Zone").alias("label")))


def load_zone_lookup(raw: DataFrame) -> ZoneLookup:
    """Drop non-numeric ids, fail on a repeated id, build labels.

    One small aggregation checks uniqueness and measures the lookup for the
    broadcast decision."""
    df = numeric_zone_rows(raw)
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("LocationID").alias("ids")).first()
    if stats["rows"] != stats["ids"]:
        raise ZoneLookupError(f"zone lookup repeats ids: {stats['rows']} rows, {stats['ids']} distinct ids")
    labels = raw.where(F.col("LocationID").rlike(_DIGITS)).select(
        F.col("LocationID").alias("id_text"), zone_label("Borough", "Zone").alias("label"))
    return ZoneLookup(df, labels, int(stats["rows"]))


def attach_zone_labels(df: DataFrame, lookup: ZoneLookup, id_col: str, label_col: str = "label") -> DataFrame:
    """Left join the label of ``id_col``; an unknown id gets NULL and no row is
    lost or multiplied.  Ids match as text: a lookup id ``007`` isn't zone 7."""
    right = lookup.labels.select(F.col("id_text").alias("_zone_id"), F.col("label").alias(label_col))
    if lookup.broadcastable:
        right = F.broadcast(right)
    return df.join(right, F.col(id_col).cast("string") == F.col("_zone_id"), "left").drop("_zone_id")


def validate_zone_lookup(raw: DataFrame) -> DataFrame:
    """One row per lookup row and problem: ``non_numeric_id``, ``repeated_id``
    (every row sharing a numeric id), ``null_borough``, ``null_zone``,
    ``untrimmed_text`` (Borough or Zone starting or ending with white space)."""
    numeric = F.col("LocationID").rlike(_DIGITS)
    id_num = F.when(numeric, F.col("LocationID").try_cast("bigint"))
    counted = raw.withColumn("_same_id", F.count(F.lit(1)).over(Window.partitionBy(id_num)))
    same_id = F.col("_same_id")
    untrimmed = r"^\s|\s$"
    checks = F.array(
        F.when(~numeric | F.col("LocationID").isNull(), F.lit("non_numeric_id")),
        F.when(numeric & (same_id > 1), F.lit("repeated_id")),
        F.when(F.col("Borough").isNull(), F.lit("null_borough")),
        F.when(F.col("Zone").isNull(), F.lit("null_zone")),
        F.when(F.col("Borough").rlike(untrimmed) | F.col("Zone").rlike(untrimmed), F.lit("untrimmed_text")),
    )
    return counted.select("LocationID", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("problem"))
