"""The Spark jobs agree with the plain-Python model on the sample and odd tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

import brute
from driftpanel import queries
from driftpanel.schema import FACT_COLUMNS, RAW_COLUMNS

FOLDERS = ["sample_dir", "odd_dir"]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, list):
        return tuple(v)
    return v


def bag(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def model(folder):
    return brute.load(folder)


def test_manifest_scan(spark, folder, model):
    cols = ["release_label", "category", "file_id", "status", "header_width", "line_count", "year_suffixes", "release_usable"]
    got = [r.asDict() for r in queries.manifest_scan(spark, folder).collect()]
    assert bag(got, cols) == bag(brute.manifest(model), cols)


def test_suffix_resolution(spark, folder, model):
    got = {(r.file_id, r.field): (r.header_position, r.header, r.suffix, r.canonical_name) for r in queries.suffix_resolution(spark, folder).collect()}
    measures = brute.measures_of(model)
    want = {}
    for f in brute.manifest(model):
        if f["status"] == "ok":
            for field, v in brute.resolve(f, measures).items():
                want[(f["file_id"], field)] = v
    assert got == want


def test_key_normalization(spark, folder, model):
    cols = ["file_id", "line_id", "raw_key", "fips_st_cnty"]
    got = [r.asDict() for r in queries.key_normalization(spark, folder).collect()]
    assert bag(got, cols) == bag(brute.parsed(model), cols)


def test_measure_coercion(spark, folder, model):
    got = Counter((r.file_id, r.line_id, r.canonical_name, _norm(r.value)) for r in queries.measure_coercion(spark, folder).collect())
    want = Counter(
        (l["file_id"], l["line_id"], name, _norm(v)) for l in brute.parsed(model) for name, v in l["measures"].items()
    )
    assert got == want


def test_category_outer_join(spark, folder, model):
    got = Counter((r.release_label, r.fips_st_cnty, r.hp_line_id, r.hf_line_id, r.pop_line_id) for r in queries.category_outer_join(spark, folder).collect())
    want = Counter(
        (p["release_label"], p["key"], *[(p[c]["line_id"] if p[c] else None) for c in ("hp", "hf", "pop")]) for p in brute.paired(model)
    )
    assert got == want


def test_build_release(spark, folder, model):
    got = [r.asDict() for r in queries.build_release(spark, folder).collect()]
    assert bag(got, RAW_COLUMNS) == bag(brute.raw_rows(model), RAW_COLUMNS)


def test_access_fact(spark, folder, model):
    df = queries.access_fact(spark, folder)
    assert tuple(df.columns) == FACT_COLUMNS
    got = [r.asDict() for r in df.collect()]
    assert bag(got, FACT_COLUMNS) == bag(brute.fact_rows(model), FACT_COLUMNS)


@pytest.mark.parametrize("hot_rows", [1, 2])
def test_salted_pairing_gives_the_same_rows(spark, odd_dir, hot_rows):
    from driftpanel.operators.extracts import Extracts
    from driftpanel.operators.joins import pair_categories
    from driftpanel.sources.tables import read_inputs

    extracts = Extracts.of(read_inputs(spark, odd_dir))
    narrow = extracts.narrow_lines()
    plain = pair_categories(narrow, extracts.measures())
    salted = pair_categories(narrow, extracts.measures(), hot_rows=hot_rows, salts=3)
    cols = plain.columns
    assert Counter(map(tuple, salted.select(*cols).collect())) == Counter(map(tuple, plain.collect()))
    pairs = Counter(
        (p["release_label"], p["key"], *[(p[c]["line_id"] if p[c] else None) for c in ("hp", "hf", "pop")])
        for p in brute.paired(brute.load(odd_dir))
    )
    got = Counter(tuple(r) for r in salted.select("release_label", "fips_st_cnty", "hp_line_id", "hf_line_id", "pop_line_id").collect())
    assert got == pairs
