"""Compare a Spark result with the query's reference SQL run by DuckDB."""

import datetime
import os
from decimal import Decimal

import duckdb

from bankmart.plans import sql as reference_sql
from bankmart.schemas import RAW_COLUMNS


def duck_connection(folder: str):
    con = duckdb.connect()
    for name in RAW_COLUMNS:
        path = os.path.join(folder, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_reference(folder: str, name: str):
    con = duck_connection(folder)
    rel = con.sql(reference_sql.load(name))
    return list(rel.columns), rel.fetchall()


def canon(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, Decimal):
        return (2, format(value.normalize(), "f") if value != 0 else "0")
    if isinstance(value, float):
        return (2, format(Decimal(repr(round(value, 9))).normalize(), "f") if value != 0 else "0")
    if isinstance(value, int):
        return (2, str(value))
    if isinstance(value, datetime.datetime):
        return (3, value.date().isoformat() if value.time() == datetime.time() else value.isoformat())
    if isinstance(value, datetime.date):
        return (3, value.isoformat())
    return (4, str(value))


def canon_rows(rows):
    return [tuple(canon(v) for v in row) for row in rows]


def assert_matches_reference(df, folder: str, name: str, ordered: bool = False):
    """Assert the Spark DataFrame has the reference's columns and rows (and order if asked)."""
    ref_cols, ref_rows = run_reference(folder, name)
    assert df.columns == ref_cols, (df.columns, ref_cols)
    got = canon_rows(df.collect())
    want = canon_rows(ref_rows)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert sorted(got) == sorted(want), _diff(sorted(got), sorted(want))
    return len(got)


def _diff(got, want):
    extra = [r for r in got if r not in want][:5]
    missing = [r for r in want if r not in got][:5]
    return f"{len(got)} rows vs {len(want)}; extra {extra}; missing {missing}"
