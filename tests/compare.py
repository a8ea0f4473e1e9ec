"""Compare a Spark result with rows from DuckDB, ignoring row order.

Floats compare with a relative tolerance (summation order differs between
engines), lists element by element, timestamps as instants.
"""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb

REL = 1e-9
ABS = 1e-12


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.timestamp()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.8e}"))
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, v)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL, abs_tol=ABS)
    return a == b


def rows_match(spark_rows, duck_rows, columns: list[str]) -> str | None:
    """None when the two row lists agree; otherwise a short description of the first difference."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=lambda r: tuple(map(_key, r)))
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=lambda r: tuple(map(_key, r)))
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)}, sql {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b):
            diff = [c for c, x, y in zip(columns, a, b) if not _close(x, y)]
            return f"rows differ in {diff}: spark {str(a)[:300]} / sql {str(b)[:300]}"
    return None
