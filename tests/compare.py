"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("agents", "members", "support_tickets", "survey_responses", "ticket_updates",
          "update_deliveries", "ticket_events")

_DUCK_TYPES = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """Same column names, types, row count and values (order only if `ordered`)."""
    rel = con.sql(sql)
    d_cols = rel.columns
    d_types = [_DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    s_cols = df.columns
    s_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert s_cols == d_cols, (s_cols, d_cols)
    assert s_types == d_types, list(zip(s_cols, s_types, d_types))
    got = [tuple(r) for r in df.collect()]
    want = rel.fetchall()
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
        assert g == w
    else:
        g, w = rows_of(got), rows_of(want)
        if g != w:
            bad = [(a, b) for a, b in zip(g, w) if a != b][:5]
            raise AssertionError(f"values differ, first: {bad}")
