"""Single pipeline steps agree with the model and with the end-to-end jobs."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import brute
from driftpanel import queries, steps
from driftpanel.schema import GEOGRAPHY, RAW_COLUMNS, STAGING_COLUMNS


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_steps_on_odd_rows(spark, odd_dir):
    model = brute.load(odd_dir)
    man = brute.manifest(model)
    usable = {(m["release_label"], m["category"], m["file_id"]) for m in man if m["status"] == "ok" and m["release_usable"]}
    assert {(r.release_label, r.category, r.file_id) for r in steps.tolerant_scan(spark, odd_dir).collect()} == usable

    measures = brute.measures_of(model)
    chosen = Counter()
    for m in man:
        if m["status"] == "ok":
            for base, (pos, header, suffix, canonical) in brute.resolve(m, measures).items():
                if pos is not None and base in {b for b, _ in measures[m["category"]]}:
                    chosen[(m["file_id"], header, suffix, canonical)] += 1
    assert bag(steps.suffix_projection(spark, odd_dir), ["file_id", "header", "suffix", "canonical_name"]) == chosen

    raw = brute.raw_rows(model)
    staged = bag(steps.stack_releases(spark, odd_dir), list(STAGING_COLUMNS))
    assert staged == Counter(tuple(r[c] for c in STAGING_COLUMNS) for r in raw)
    assert bag(steps.release_rows(spark, odd_dir), list(RAW_COLUMNS)) == Counter(tuple(r[c] for c in RAW_COLUMNS) for r in raw)

    totals = Counter(
        (r["fips_st_cnty"], r["release_year"], sum((r[c] or Decimal(0)) for c in ("primary_care_mds", "primary_care_dos", "nurse_practitioners", "physician_assistants")))
        for r in raw
    )
    assert bag(steps.null_safe_totals(spark, odd_dir), ["fips_st_cnty", "release_year", "total_primary_care_providers"]) == totals


def test_passthrough_and_stripped_cells(spark, odd_dir):
    model = brute.load(odd_dir)
    measures = brute.measures_of(model)
    files = {m["file_id"]: m for m in brute.manifest(model) if m["status"] == "ok"}
    cells, stripped = Counter(), Counter()
    for line in model["extract_lines"]:
        if (file := files.get(line["file_id"])) is None:
            continue
        fields, places = brute.split_fields(line["line"])[0], brute.resolve(file, measures)
        found = []
        for name in ("fips_st_cnty", *GEOGRAPHY):
            place = places.get(name, (None,))[0]
            found.append(brute.unquote(fields[place - 1]) if place is not None and place <= len(fields) else None)
        cells[(line["file_id"], line["line_id"], *found)] += 1
        for name, raw in zip(GEOGRAPHY, found[1:], strict=True):
            if raw is not None:
                stripped[(line["file_id"], line["line_id"], name, raw, raw.strip(), raw.strip() or None)] += 1
    assert bag(steps.passthrough_projection(spark, odd_dir), ["file_id", "line_id", "fips_st_cnty", *GEOGRAPHY]) == cells
    assert bag(steps.strip_text(spark, odd_dir)) == stripped and any(r[3] != r[4] for r in stripped)


def test_attributes_split_and_joined_again(spark, odd_dir):
    model = brute.load(odd_dir)
    lines = [r for r in brute.parsed(model) if r["category"] == "hp"]
    halves = steps.split_attributes(spark, odd_dir)
    keys = ["release_label", "fips_st_cnty", "line_id"]
    assert bag(halves.where("half = 'geography'"), keys + list(GEOGRAPHY)) == Counter(tuple(r[c] for c in (*keys, *GEOGRAPHY)) for r in lines)
    assert bag(halves.where("half = 'measures'"), [*keys, "nurse_practitioners"]) == Counter(
        (*(r[c] for c in keys), r["measures"].get("nurse_practitioners")) for r in lines
    )
    joined = Counter()
    for row in brute.raw_rows(model):
        same = [r for r in lines if r["fips_st_cnty"] is not None and (r["release_label"], r["fips_st_cnty"]) == (row["release_year"], row["fips_st_cnty"])]
        for found in same or [dict.fromkeys(GEOGRAPHY)]:
            joined[tuple((row | {g: found[g] for g in GEOGRAPHY})[c] for c in RAW_COLUMNS)] += 1
    assert bag(steps.attach_attributes(spark, odd_dir), list(RAW_COLUMNS)) == joined


def test_catalog_scan_equals_the_built_rows(spark, sample_dir):
    assert bag(steps.catalog_scan(spark, sample_dir)) == bag(queries.build_release(spark, sample_dir))
