"""Column profile and site plan against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import brute
from driftpanel import queries
from driftpanel.operators.planning import SITES


def test_profile_of_every_column(spark, odd_dir):
    model = brute.load(odd_dir)
    measures = brute.measures_of(model)
    files = {m["file_id"]: m for m in brute.manifest(model) if m["status"] == "ok"}
    lines = defaultdict(list)
    for line in model["extract_lines"]:
        if line["file_id"] in files:
            lines[line["file_id"]].append([brute.unquote(f).strip() for f in brute.split_fields(line["line"])[0]])
    expected = Counter()
    for own, file in files.items():
        kept = {place: canonical for place, _, _, canonical in brute.resolve(file, measures).values() if place}
        for place, header in enumerate(file["header_line"].split(","), start=1):
            texts = [f[place - 1] for f in lines[own] if len(f) >= place and f[place - 1]]
            numbers = [v for v in map(brute.parse_value, texts) if v is not None]
            sizes = (len(lines[own]), len(lines[own]) - len(texts), len(numbers), len(texts) - len(numbers), len(set(texts)))
            expected[(own, place, header, *sizes, min(numbers, default=None), max(numbers, default=None), kept.get(place))] += 1
    assert Counter(tuple(r) for r in queries.extract_column_profile(spark, odd_dir).collect()) == expected


def test_sites_go_where_most_people_share_one(spark, odd_dir):
    need = defaultdict(set)
    for r in brute.fact_rows(brute.load(odd_dir)):
        if r["fips_st_cnty"] and (r["population"] or 0) > 0 and (r["pct_below_poverty"] or 0) > 0:
            poor = float(r["population"]) * float(r["pct_below_poverty"]) / 100
            need[(r["release_year"], r["fips_st_cnty"])].add((poor, sum(max(r[c] or Decimal(0), Decimal(0)) for c in SITES)))
    expected = set()
    for release in {k[0] for k in need}:
        known = {k: next(iter(v)) for k, v in need.items() if k[0] == release and len(v) == 1}
        options = sorted((poor / (float(sites) + i) for poor, sites in known.values() for i in range(1, 41)), reverse=True)
        last = options[39]
        for key, (poor, sites) in known.items():
            new = sum(poor / (float(sites) + i) >= last for i in range(1, 41))
            if new:
                expected.add((*key, poor, sites, new, poor / (float(sites) + new)))
    assert {tuple(r) for r in queries.safety_net_site_plan(spark, odd_dir, 40).collect()} == expected
