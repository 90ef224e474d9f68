"""Serving records: each report row as a hash of text fields.

A record set is a table ``(hash_key, field, value)`` with one row per field
of a hash.  Reports become records with one projection and ``inline``; NULL
values give no field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.config import TOP_DESTINATIONS, ZONE_COUNT
from faresight.functions.text import double_text, integer_text

RECORD_COLUMNS = ["hash_key", "field", "value"]


def _field(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("field"), value.cast("string").alias("value"))


def to_records(report: DataFrame, key: Column, fields: Column) -> DataFrame:
    """``fields`` is an array of ``struct(field, value)``; NULL values are dropped."""
    return (report.select(key.alias("hash_key"), F.inline(fields))
            .where(F.col("value").isNotNull())
            .select(*RECORD_COLUMNS))


def with_key_prefix(records: DataFrame, prefix: str) -> DataFrame:
    """Prefix every hash key, so several applications can share one store."""
    if not prefix:
        return records
    return records.select(F.concat(F.lit(prefix), F.col("hash_key")).alias("hash_key"), "field", "value")


def monthly_records(report: DataFrame, *, full_precision: bool = False) -> DataFrame:
    """Fields ``year_month``, ``avg_ratio`` and ``count`` keyed ``YYYY/MM``.

    The key always pads the month, also for the sql profile whose report
    prints it unpadded; a full-precision ratio is written as double text."""
    month = F.col("month").cast("int")
    key = F.format_string("%04d/%02d", F.col("year"), month)
    ratio = double_text("avgRatio") if full_precision else F.col("avgRatio")
    fields = F.array(_field("year_month", key), _field("avg_ratio", ratio),
                     _field("count", integer_text("count")))
    return to_records(report, key, fields)


def hourly_records(report: DataFrame, n: int = ZONE_COUNT) -> DataFrame:
    """Fields ``Hour``, ``AvgTip``, ``StdDevTip``, ``MostPopularPayment`` and a
    ``Loc<n>`` field for every zone whose share text is not ``0``."""
    fixed = F.array(_field("Hour", F.col("hour")), _field("AvgTip", double_text("avgTip")),
                    _field("StdDevTip", double_text("stdDevTip")),
                    _field("MostPopularPayment", integer_text("popPayment")))
    zone_fields = ", ".join(f"named_struct('field', 'Loc{i}', 'value', perc_PU{i})" for i in range(1, n + 1))
    zones = F.filter(F.expr(f"array({zone_fields})"), lambda f: f["value"] != F.lit("0"))
    return to_records(report, F.col("hour"), F.concat(fixed, zones))


def daily_records(report: DataFrame, k: int = TOP_DESTINATIONS,
                  measures: Sequence[tuple[str, str]] = (("location", "location"), ("trips", "trips"),
                                                         ("meanPassengers", "meanPassengers"),
                                                         ("meanFareAmount", "meanFareAmount"),
                                                         ("stDevFareAmount", "stdDevFareAmount"))) -> DataFrame:
    """Field ``day`` and, per rank r, ``location<r>``, ``trips<r>``,
    ``meanPassengers<r>``, ``meanFareAmount<r>`` and ``stdDevFareAmount<r>``
    (the report's ``stDev`` columns are published as ``stdDev``)."""
    fields = [_field("day", F.col("day"))]
    for column, field in measures:
        fields += [_field(f"{field}{r}", F.col(f"{column}{r}")) for r in range(1, k + 1)]
    return to_records(report, F.col("day"), F.array(*fields))
