"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "settlements", "txn_fact", "tariffs", "liquidaciones", "costos_marcas", "costos_rechazadas",
    "costos_checkin", "transacciones", "objetivos", "segmentacion", "lista_comercios", "export_cells",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return decimal.Decimal(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, sql, folder, check_names=True):
    con = duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = rows_of_spark(df)
    if check_names:
        assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"row {i}:\n spark {a}\n duck  {b}"
