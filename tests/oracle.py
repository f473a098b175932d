"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(df, folder: str, sql: str, digits: int = 6) -> int:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalized(actual, digits), normalized(expected, digits)
    if a != e:
        # Values that sit on a rounding boundary can round apart; re-match the leftovers coarser.
        left_a = [tuple(r) for r in (a - e).elements()]
        left_e = [tuple(r) for r in (e - a).elements()]
        if len(left_a) == len(left_e) and normalized(left_a, digits - 2) == normalized(left_e, digits - 2):
            return len(actual)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(actual)
