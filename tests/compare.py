"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "restaurant_sales", "menu", "members", "customer_orders", "runner_orders",
    "runners", "pizza_names", "pizza_recipes", "pizza_toppings", "ratings",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", float(v)) if abs(v) > 10**15 else ("num", str(v.normalize() + 0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", float(f"{v:.10g}"))
    if isinstance(v, int):
        return ("num", str(Decimal(v)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def differences(spark_rows, sql_rows, limit: int = 5) -> list:
    """Rows in one result but not the other (at most ``limit`` of each)."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return [] if not only_a and not only_b else [("spark", only_a), ("sql", only_b)]
