"""Reshaping: zone counts spread into slots, share texts and folded ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.config import ZONE_COUNT
from faresight.functions.text import decimal_pattern


def zone_count_pivot(zone_rows: DataFrame, key: str = "hour", zone: str = "PULocationID",
                     n: int = ZONE_COUNT) -> DataFrame:
    """``(key, `1` .. `n`)``: per key, the rows of each zone id, NULL for none.

    ``pivot`` with the explicit values 1..n is planned as a partial
    (key, zone) count followed by ``PivotFirst``, which writes each count
    straight into its zone's slot; nothing searches per slot."""
    return zone_rows.groupBy(key).pivot(zone, list(range(1, n + 1))).count()


def zone_count_columns(zone_rows: DataFrame, key: str = "hour", zone: str = "PULocationID",
                       n: int = ZONE_COUNT, prefix: str = "zone_") -> DataFrame:
    """``(key, zone_1 .. zone_n)``: ``zone_count_pivot`` with 0 for no rows.
    The wide projections are given as SQL text, parsed in one call."""
    wide = zone_count_pivot(zone_rows, key, zone, n)
    return wide.selectExpr(f"`{key}`", *[f"coalesce(`{i}`, 0L) AS {prefix}{i}" for i in range(1, n + 1)])


def with_slot_total(wide: DataFrame, n: int = ZONE_COUNT, prefix: str = "zone_",
                    total: str = "total") -> DataFrame:
    """Add the sum of the n slot columns as its own column, computed once per row."""
    return wide.selectExpr("*", " + ".join(f"{prefix}{i}" for i in range(1, n + 1)) + f" AS {total}")


def slot_share_sql(total: str, n: int = ZONE_COUNT, prefix: str = "zone_") -> list[str]:
    """SQL text of each slot column over ``total``, in slot order."""
    return [f"{prefix}{i} / {total}" for i in range(1, n + 1)]


def formatted_sql(value_sql: str, digits: int) -> str:
    """SQL text of ``format_decimal`` (at most ``digits`` decimals, half-even)."""
    return f"format_number({value_sql}, '{decimal_pattern(digits)}')"


def share_text_sql(count_sql: str, total_sql: str, digits: int) -> str:
    """SQL text of a zone share as text: ``0`` for an empty slot without
    formatting it (most of an hour's 265 slots are empty), else the rounded
    fraction."""
    return (f"CASE WHEN coalesce({count_sql}, 0) = 0 THEN '0' "
            f"ELSE {formatted_sql(f'{count_sql} / {total_sql}', digits)} END")


def fold_ranked(ranked: DataFrame, key: str, measures: Sequence[tuple[str, str]], k: int,
                rank_col: str = "rank") -> DataFrame:
    """Fold up to k ranked rows per key into one row.

    ``measures`` are ``(source column, output prefix)`` pairs; the output
    columns go measure by measure, then rank (``trips1..k`` before
    ``mean1..k``).  A missing rank leaves NULLs and keys never mix.  Rows
    arrive partitioned by ``key`` from the ranking window, so this aggregate
    adds no shuffle."""
    aggs = []
    for source, prefix in measures:
        for r in range(1, k + 1):
            aggs.append(F.max(F.when(F.col(rank_col) == r, F.col(source))).alias(f"{prefix}{r}"))
    return ranked.groupBy(key).agg(*aggs)
