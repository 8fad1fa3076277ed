"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from ledgerkit.schemas import SOURCE_TABLES


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.00000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck(folder: str, sql: str, views: dict | None = None) -> tuple[list[str], Counter]:
    """Run ``sql`` in DuckDB over the source tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, body in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, folder: str, sql: str, views: dict | None = None) -> None:
    cols, expected = duck(folder, sql, views)
    got = rows_of(df, cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )


def plan(df) -> str:
    """The physical plan, before it runs."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    return sum("Exchange hashpartitioning" in line for line in plan(df).splitlines())
