"""Helpers shared by the tests: DuckDB views over the same Parquet tables and multiset comparison."""

from __future__ import annotations

import json
import math
from collections import Counter

import duckdb

from slotcast.schemas import SOURCE_SCHEMAS


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    return con


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if json_cols and isinstance(v, str):
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False))
        except ValueError:
            return v
    if hasattr(v, "item"):
        return v.item()
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def rows_of(records, columns, json_columns=()) -> Counter:
    out = Counter()
    for r in records:
        out[tuple(_norm(r[i], columns[i] in json_columns) for i in range(len(columns)))] += 1
    return out


def spark_rows(df, json_columns=()) -> Counter:
    cols = df.columns
    return rows_of([tuple(r) for r in df.collect()], cols, json_columns)


def duck_rows(con, sql: str, columns, json_columns=()) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    records = res.fetchall()
    idx = [names.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in records], list(columns), json_columns)


def assert_same(df, con, sql: str, json_columns=()):
    got = spark_rows(df, json_columns)
    want = duck_rows(con, sql, df.columns, json_columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
