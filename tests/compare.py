"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["trips", "agent_weights", "stays", "cell_inventory", "geo_hierarchy", "sa1_boundaries",
          "sa1_zones", "sa4_zones", "suburb_boundaries"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[Counter, list[str]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return Counter(tuple(norm(x) for x in r) for r in cur.fetchall()), names


def _coarse(v):
    """A sort key that tolerates the last bits of floating-point sums."""
    if isinstance(v, float):
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", "" if v is None else str(v), v is None)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Equal as multisets of rows, floats equal to nine significant digits or within a relative 1e-7."""
    got = spark_rows(df)
    exp, names = duck_rows(con, sql)
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} sql {names}"
    if got == exp:
        return True, f"{sum(got.values())} rows equal"
    missing, extra = exp - got, got - exp
    a = sorted(missing.elements(), key=_coarse)
    b = sorted(extra.elements(), key=_coarse)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return True, f"{sum(got.values())} rows equal within rounding"
    return False, (f"spark {sum(got.values())} rows, sql {sum(exp.values())}; "
                   f"only in sql {list(missing.items())[:2]}; only in spark {list(extra.items())[:2]}")
