"""Spark jobs agree with their DuckDB SQL over the same tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from driftpanel import queries
from driftpanel.operators import extracts, joins, panel
from driftpanel.sources import header, manifest
from driftpanel.sources.tables import INPUT_TABLES

RAW = joins.RAW_RELEASE_SQL
FACT = panel.ACCESS_FACT_SQL


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, list):
        return tuple(v)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def test_fact_matches_duckdb_sql_on_the_sample(spark, sample_dir):
    cols, rows = duck_rows(sample_dir, FACT)
    df = queries.access_fact(spark, sample_dir)
    assert Counter(tuple(norm(v) for v in r) for r in df.collect()) == Counter(tuple(norm(v) for v in r) for r in rows)
