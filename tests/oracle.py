"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("merchants", "balances", "charges", "withdrawals", "charge_updates", "payouts", "fee_plans", "balance_history")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            if os.path.exists(f"{folder}/{t}.parquet"):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        res = con.execute(sql)
        return [d[0] for d in res.description], res.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> str:
    # Floats may differ in the last digits with summation order; sort on
    # the other fields and on floats rounded to six significant digits.
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, folder: str, sql: str) -> None:
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    got = canonical(df.collect())
    want = canonical(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"first differences (got, expected): {bad[:3]}"
