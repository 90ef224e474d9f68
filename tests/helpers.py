"""What several tests share: small trip tables, the data folders, and DuckDB
over the same tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pandas as pd

from faresight.sources.trips import TRIP_COLUMN_NAMES, TRIP_SCHEMA

TABLES = ["yellow_2021_12", "yellow_2022_01", "yellow_2022_02", "taxi_zones", "serving_store"]

DEFAULTS = {
    "VendorID": 1, "tpep_pickup_datetime": datetime(2021, 12, 10, 12, 0),
    "tpep_dropoff_datetime": datetime(2021, 12, 10, 12, 20), "passenger_count": 1.0, "trip_distance": 1.0,
    "RatecodeID": 1.0, "store_and_fwd_flag": "N", "PULocationID": 1, "DOLocationID": 1, "payment_type": 1,
    "fare_amount": 10.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0,
    "improvement_surcharge": 0.3, "total_amount": 10.0, "congestion_surcharge": 2.5, "airport_fee": 0.0,
}


def trips(spark, *rows: dict):
    """A trip table with the canonical schema; unspecified columns take defaults."""
    data = [tuple({**DEFAULTS, **r}[c] for c in TRIP_COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(data, TRIP_SCHEMA)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for row in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in row))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if isinstance(v, (int, float)):  # pandas turns whole numbers with nulls into doubles
            key.append((2, round(v, 6) if math.isfinite(v) else str(v)))
        elif v is None:
            key.append((0, ""))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_matches_sql(df, sql: str, folder: str, rel: float = 1e-9) -> None:
    """The Spark result equals the DuckDB statement's, ignoring row order."""
    con = duck(folder)
    expected = con.execute(sql).df()
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(_frame_rows(actual), key=_sort_key)
    e = sorted(_frame_rows(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        for col, x, y in zip(actual.columns, ra, re):
            assert _same(x, y, rel), f"row {i} column {col}: {x!r} != {y!r}\n{ra}\n{re}"
