"""Comparing a Spark result with a DuckDB SQL statement over the same parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from freightlens.sources.schemas import RAW_SCHEMAS


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def values_close(a, b, tol_abs: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= max(tol_abs, 1e-9 * max(1.0, abs(float(a)), abs(float(b))))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y, tol_abs) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, root: str, sql: str, keys: list[str] | None = None,
                   rounded: dict[str, int] | None = None, ordered: bool = False) -> None:
    """Rows of ``spark_df`` equal DuckDB's rows for ``sql``, compared by column name.

    ``rounded`` maps columns rounded to n decimals: the two engines may
    round an exact tie differently, so one unit in the last place is allowed.
    """
    cols, expected = duck_rows(root, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if not ordered:
        idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        expected.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    tol = {c: 1.0001 * 10 ** -n for c, n in (rounded or {}).items()}
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            assert values_close(a, b, tol.get(c, 1e-9)), f"column {c}: {a!r} != {b!r}\nrow {g}\nexpected {e}"


def same_rows(found, expected) -> None:
    """Both DataFrames hold the same rows, in any order."""
    assert found.columns == expected.columns
    rows = [sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key) for df in (found, expected)]
    assert len(rows[0]) == len(rows[1])
    for a, b in zip(*rows):
        assert values_close(a, b, 1e-9), f"{a}\n{b}"
