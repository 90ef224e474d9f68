"""Per-group numbering and top-k.

``row_number`` gives consecutive ranks with no repeats; ties are broken by
the extra order columns, so results never depend on arrival order.  A
``rank <= k`` filter right on top of the window lets Spark plan a
``WindowGroupLimit``, which keeps only k rows per group inside each task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    return rank_within(df, partition, order, rank_col).where(F.col(rank_col) <= k)


def destination_order() -> list[Column]:
    """Most trips first, the lower zone id first on a tie."""
    return [F.desc("trips"), F.asc("DOLocationID")]


def rank_destinations(day_stats: DataFrame) -> DataFrame:
    return rank_within(day_stats, ["day"], destination_order())


def top_destinations(day_stats: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(day_stats, ["day"], destination_order(), k)
