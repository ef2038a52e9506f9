"""Reports over the fact and the extracts agree with plain-Python versions of their rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from driftpanel.operators import analytics, quality
from driftpanel.operators.corrections import correction_diff
from driftpanel.operators.joins import lines_per_key, paired_row_counts
from driftpanel.queries import Layers
from driftpanel.sources.header import header_drift
from driftpanel.sources.tables import read_inputs

KEY = "fips_st_cnty"
RATE = "primary_care_providers_per_10k"


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def bag_rows(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def spark_bag(df, cols=None):
    cols = cols or df.columns
    return bag_rows([r.asDict() for r in df.collect()], cols)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    layers = Layers.of(read_inputs(spark, folder))
    model = brute.load(folder)
    return layers, model, brute.fact_rows(model)


def ranks(rows, value, ascending, by=("release_year",)):
    out = []
    for r in rows:
        v = r[value]
        if v is None:
            out.append(None)
            continue
        better = sum(
            1
            for o in rows
            if all(o[b] == r[b] for b in by) and o[value] is not None and (o[value] < v if ascending else o[value] > v)
        )
        out.append(better + 1)
    return out


def test_county_comparison(case):
    layers, _, fact = case
    rr, ur, pr = ranks(fact, RATE, True), ranks(fact, "pct_uninsured_under65", False), ranks(fact, "pct_below_poverty", False)
    want = [dict(f, rate_rank=a, uninsured_rank=b, poverty_rank=c) for f, a, b, c in zip(fact, rr, ur, pr)]
    df = analytics.county_comparison(layers.fact)
    assert spark_bag(df) == bag_rows(want, df.columns)


def test_underserved_top_k_and_deciles(case):
    layers, _, fact = case
    rr = ranks(fact, RATE, True)
    want = [dict(f, rate_rank=r) for f, r in zip(fact, rr) if r is not None and r <= 25]
    df = analytics.underserved_top_k(layers.fact, 25)
    assert spark_bag(df) == bag_rows(want, df.columns)

    rated = [dict(f, rate_rank=r) for f, r in zip(fact, rr) if r is not None]
    n = Counter(f["release_year"] for f in rated)
    groups = defaultdict(list)
    for f in rated:
        groups[(f["release_year"], (10 * (f["rate_rank"] - 1)) // n[f["release_year"]] + 1)].append(f)
    want = [
        dict(
            release_year=k[0], decile=k[1], fact_rows=len(g), min_rate=min(x[RATE] for x in g), max_rate=max(x[RATE] for x in g),
            population_total=sum((x["population"] for x in g if x["population"] is not None), Decimal(0))
            if any(x["population"] is not None for x in g) else None,
        )
        for k, g in groups.items()
    ]
    df = analytics.rate_deciles(layers.fact)
    assert spark_bag(df) == bag_rows(want, df.columns)


def trend_rows(fact):
    per = defaultdict(list)
    for f in fact:
        if f[KEY] is not None:
            per[(f[KEY], f["release_year"])].append(f)
    out = []
    for f in fact:
        if f[KEY] is None:
            continue
        earlier = sorted(r for (k, r) in per if k == f[KEY] and r < f["release_year"])
        prev = earlier[-1] if earlier else None
        p = per[(f[KEY], prev)][0] if prev and len(per[(f[KEY], prev)]) == 1 else None

        def diff(c):
            return None if p is None or f[c] is None or p[c] is None else f[c] - p[c]

        out.append(
            dict(
                fips_st_cnty=f[KEY], release_year=f["release_year"], previous_release=prev, primary_care_providers_per_10k=f[RATE],
                rate_change=diff(RATE), uninsured_change=diff("pct_uninsured_under65"), poverty_change=diff("pct_below_poverty"),
                county_name=f["county_name"],
            )
        )
    return out


def test_release_trend_and_growth_leaders(case):
    layers, _, fact = case
    want = trend_rows(fact)
    df = analytics.release_trend(layers.fact)
    assert spark_bag(df) == bag_rows(want, df.columns)

    changed = [t for t in want if t["rate_change"] is not None]
    lr = ranks(changed, "rate_change", False)
    leaders = [dict(t, leader_rank=r) for t, r in zip(changed, lr) if r <= 10]
    df = analytics.growth_leaders(layers.fact, 10)
    assert spark_bag(df) == bag_rows(leaders, df.columns)


def usable_releases(model):
    return sorted({m["release_label"] for m in brute.manifest(model) if m["release_usable"]})


def test_rank_shift_balanced_panel_pivot(case):
    layers, model, fact = case
    usable = usable_releases(model)
    rr = ranks(fact, RATE, True)
    ranked = defaultdict(list)
    for f, r in zip(fact, rr):
        if f[KEY] is not None and r is not None:
            ranked[(f[KEY], f["release_year"])].append(r)
    want = []
    for a, b in zip(usable, usable[1:]):
        for (k, rel), rs in ranked.items():
            if rel == a and len(rs) == 1 and len(ranked.get((k, b), [])) == 1:
                to = ranked[(k, b)][0]
                want.append(dict(fips_st_cnty=k, from_release=a, to_release=b, from_rank=rs[0], to_rank=to, rank_change=to - rs[0]))
    df = analytics.rank_shift(layers.fact, usable)
    assert spark_bag(df) == bag_rows(want, df.columns)

    by_key = defaultdict(list)
    for f in fact:
        if f[KEY] is not None:
            by_key[f[KEY]].append(f)
    want = [
        dict(fips_st_cnty=k, releases=len(usable), fact_rows=len(rows), first_release=min(r["release_year"] for r in rows),
             last_release=max(r["release_year"] for r in rows))
        for k, rows in by_key.items()
        if all(any(r["release_year"] == u for r in rows) for u in usable)
    ]
    df = analytics.balanced_panel(layers.fact, usable)
    assert spark_bag(df) == bag_rows(want, df.columns)

    want = []
    for k, rows in by_key.items():
        row = {KEY: k}
        for u in usable:
            here = [r for r in rows if r["release_year"] == u]
            row["rate_" + u.replace("-", "_")] = here[0][RATE] if len(here) == 1 else None
        want.append(row)
    df = analytics.release_pivot(layers.fact, usable)
    assert spark_bag(df) == bag_rows(want, df.columns)


def pooled(rows, count_col):
    pos = [r for r in rows if r["population"] is not None and r["population"] > 0]
    if not pos:
        return None
    return brute.rate(sum(((r[count_col] or Decimal(0)) for r in pos), Decimal(0)), sum((r["population"] for r in pos), Decimal(0)))


def dsum(rows, col):
    vals = [r[col] for r in rows if r[col] is not None]
    return sum(vals, Decimal(0)) if vals else None


def weighted(rows, col):
    ok = [r for r in rows if r["population"] is not None and r["population"] > 0 and r[col] is not None]
    if not ok:
        return None
    return sum(float(r[col]) * float(r["population"]) for r in ok) / sum(float(r["population"]) for r in ok)


def test_state_reports(case):
    layers, _, fact = case
    groups = defaultdict(list)
    for f in fact:
        if f["state_fips_code"] is not None:
            groups[(f["state_fips_code"], f["release_year"])].append(f)
    summary = [
        dict(
            state_fips_code=s, release_year=r, counties=len({x[KEY] for x in g if x[KEY] is not None}), fact_rows=len(g),
            population_total=dsum(g, "population"), providers_total=dsum(g, "total_primary_care_providers"),
            pooled_rate=pooled(g, "total_primary_care_providers"),
            weighted_pct_uninsured=weighted(g, "pct_uninsured_under65"), weighted_pct_below_poverty=weighted(g, "pct_below_poverty"),
        )
        for (s, r), g in groups.items()
    ]
    df = analytics.state_access_summary(layers.fact)
    assert spark_bag(df) == bag_rows(summary, df.columns)

    by_state = {(s["state_fips_code"], s["release_year"]): s["pooled_rate"] for s in summary}
    rel = [
        dict(fips_st_cnty=f[KEY], state_fips_code=f["state_fips_code"], release_year=f["release_year"], primary_care_providers_per_10k=f[RATE],
             state_pooled_rate=by_state[(f["state_fips_code"], f["release_year"])],
             rate_gap=None if by_state[(f["state_fips_code"], f["release_year"])] is None else f[RATE] - by_state[(f["state_fips_code"], f["release_year"])])
        for f in fact if f[RATE] is not None and f["state_fips_code"] is not None
    ]
    df = analytics.state_relative_rate(layers.fact)
    assert spark_bag(df) == bag_rows(rel, df.columns)

    trend = []
    for (s, r), rate in by_state.items():
        prev = sorted(x for (t, x) in by_state if t == s and x < r)
        p = prev[-1] if prev else None
        trend.append(dict(state_fips_code=s, release_year=r, previous_release=p, pooled_rate=rate,
                          pooled_rate_change=None if p is None or rate is None or by_state[(s, p)] is None else rate - by_state[(s, p)]))
    df = analytics.state_trend(layers.fact)
    assert spark_bag(df) == bag_rows(trend, df.columns)

    kinds = ["primary_care_mds", "primary_care_dos", "nurse_practitioners", "physician_assistants"]
    mix = []
    for (s, r), g in groups.items():
        sums = {k: sum(((x[k] or Decimal(0)) for x in g), Decimal(0)) for k in kinds}
        total = sum(sums.values(), Decimal(0))
        share = None if total == 0 else float(sums["nurse_practitioners"] + sums["physician_assistants"]) / float(total)
        mix.append(dict(state_fips_code=s, release_year=r, **sums, total=total, non_physician_share=share))
    df = analytics.provider_mix_by_state(layers.fact)
    assert spark_bag(df) == bag_rows(mix, df.columns)

    facilities = []
    for (s, r), g in groups.items():
        row = dict(state_fips_code=s, release_year=r, **{c: dsum(g, c) for c in analytics.FACILITIES})
        row["beds_per_10k"] = pooled(g, "hospital_beds")
        facilities.append(row)
    df = analytics.facility_supply_summary(layers.fact)
    assert spark_bag(df) == bag_rows(facilities, df.columns)


def test_national_rollup(case):
    layers, _, fact = case
    groups = defaultdict(list)
    for f in fact:
        groups[("state", f["release_year"], f["state_fips_code"])].append(f)
        groups[("release", f["release_year"], None)].append(f)
        groups[("all", None, None)].append(f)
    want = [
        dict(rollup_level=l, release_year=r, state_fips_code=s, fact_rows=len(g), population_total=dsum(g, "population"),
             providers_total=dsum(g, "total_primary_care_providers"), pooled_rate=pooled(g, "total_primary_care_providers"))
        for (l, r, s), g in groups.items()
    ]
    df = analytics.national_rollup(layers.fact)
    assert spark_bag(df) == bag_rows(want, df.columns)


def test_rates_by_type_and_unmatched(case):
    layers, _, fact = case
    types = analytics.RATE_TYPES
    want = [
        dict(fips_st_cnty=f[KEY], release_year=f["release_year"], primary_care_providers_per_10k=f[RATE],
             **{f"{t}_per_10k": brute.rate(f[t] or Decimal(0), f["population"]) for t in types})
        for f in fact
    ]
    df = analytics.provider_rates_by_type(layers.fact)
    assert spark_bag(df) == bag_rows(want, df.columns)

    unmatched = Counter((f["release_year"], f[KEY]) for f in fact if f["county_name"] is None and f["state_fips_code"] is None)
    df = analytics.unmatched_counties(layers.fact)
    assert spark_bag(df) == bag_rows([dict(release_year=r, fips_st_cnty=k, fact_rows=n) for (r, k), n in unmatched.items()], df.columns)


def test_duplicate_keys_and_spellings(case):
    layers, model, _ = case
    lines = brute.parsed(model)
    files = {m["file_id"]: m for m in brute.manifest(model)}
    groups = defaultdict(list)
    for l in lines:
        if l[KEY] is not None:
            groups[(l["file_id"], l[KEY])].append(l)
    want = [
        dict(file_id=f, release_label=files[f]["release_label"], category=files[f]["category"], fips_st_cnty=k, line_count=len(g),
             distinct_lines=len({x["line"] for x in g}), raw_keys=sorted({x["raw_key"] for x in g}), exact_copy=len({x["line"] for x in g}) == 1)
        for (f, k), g in groups.items() if len(g) >= 2
    ]
    df = quality.duplicate_key_report(layers.extracts)
    assert spark_bag(df) == bag_rows(want, df.columns)

    per_key = defaultdict(list)
    for l in lines:
        if l[KEY] is not None:
            per_key[l[KEY]].append(l)
    want = [
        dict(fips_st_cnty=k, spellings=sorted({x["raw_key"] for x in g}), files=len({x["file_id"] for x in g}), lines=len(g))
        for k, g in per_key.items() if len({x["raw_key"] for x in g}) >= 2
    ]
    df = quality.key_spelling_variants(layers.extracts)
    assert spark_bag(df) == bag_rows(want, df.columns)


def test_coverage_quarantine_audit(case):
    layers, model, _ = case
    pairs = brute.paired(model)
    presence = defaultdict(lambda: [False, False, False])
    for p in pairs:
        if p["key"] is not None:
            for i, c in enumerate(("hp", "hf", "pop")):
                presence[(p["release_label"], p["key"])][i] |= p[c] is not None
    want = Counter((r, *flags) for (r, _), flags in presence.items())
    df = quality.category_coverage(lines_per_key(layers.extracts.narrow_lines()))
    got = Counter((r.release_label, r.in_hp, r.in_hf, r.in_pop) for r in df.collect() for _ in range(r.counties))
    assert got == want

    man = {m["file_id"]: m for m in brute.manifest(model) if m["status"] == "ok"}
    flagged = []
    for line in model["extract_lines"]:
        if line["file_id"] not in man:
            continue
        fields, open_quote = brute.split_fields(line["line"])
        width = man[line["file_id"]]["header_width"]
        key = [l for l in brute.parsed({**model, "extract_lines": [line]}) ][0][KEY]
        reason = "open_quote" if open_quote else "field_count" if len(fields) != width else "null_key" if key is None else None
        if reason:
            flagged.append(dict(file_id=line["file_id"], line_id=line["line_id"], reason=reason, field_count=len(fields), header_width=width))
    df = quality.malformed_lines(layers.extracts)
    assert spark_bag(df) == bag_rows(flagged, df.columns)

    measures = brute.measures_of(model)
    raw = brute.raw_rows(model)
    lines = brute.parsed(model)
    audit = []
    for fid, m in man.items():
        res = brute.resolve(m, measures)
        keys = Counter(l[KEY] for l in lines if l["file_id"] == fid)
        ms = [res[b] for b, _ in measures[m["category"]]]
        audit.append(dict(
            release_label=m["release_label"], category=m["category"], file_id=fid, header_width=m["header_width"],
            measures_matched=sum(1 for x in ms if x[0] is not None), measures_missing=sum(1 for x in ms if x[0] is None),
            top_suffix_measures=sum(1 for x in ms if x[2] == m["year_suffixes"][0]), line_rows=m["line_count"],
            null_keys=keys.get(None, 0), duplicate_keys=sum(1 for k, n in keys.items() if k is not None and n > 1),
            release_rows=sum(1 for r in raw if r["release_year"] == m["release_label"]),
        ))
    df = quality.ingest_audit(layers.extracts, paired_row_counts(lines_per_key(layers.extracts.narrow_lines())))
    assert spark_bag(df) == bag_rows(audit, df.columns)


def test_lookup_reports(case):
    layers, model, fact = case
    lookup = [a for a in model["area_codes"] if a["summary_level"] == "050"]
    codes = defaultdict(list)
    for a in lookup:
        codes[a["county_fips_code"]].append(a["area_name"])
    want = [
        dict(fips_st_cnty=c, county_rows=len(n), distinct_names=len({x for x in n if x is not None}), names=sorted({x for x in n if x is not None}))
        for c, n in codes.items() if len(n) >= 2
    ]
    df = quality.lookup_duplicates(layers.lookup)
    assert spark_bag(df) == bag_rows(want, df.columns)

    usable = usable_releases(model)
    present = {(r["release_year"], r[KEY]) for r in brute.raw_rows(model)}
    want = [
        dict(release_year=u, fips_st_cnty=c, county_names=sorted({x for x in n if x is not None}))
        for c, n in codes.items() for u in usable if (u, c) not in present
    ]
    df = quality.lookup_orphans(layers.lookup, layers.panel, usable)
    assert spark_bag(df) == bag_rows(want, df.columns)

    states = defaultdict(set)
    for a in lookup:
        states[a["county_fips_code"]].add(a["state_fips_code"])
    groups = defaultdict(set)
    for r in brute.raw_rows(model):
        if r[KEY] is not None and len(r[KEY]) >= 2:
            groups[(r["release_year"], r[KEY])]
            if r["fips_st"] is not None:
                groups[(r["release_year"], r[KEY])].add(r["fips_st"])
    want = []
    for (rel, k), ex in groups.items():
        ls = states.get(k.rjust(5, "0") if len(k) < 5 else k, set())
        if any(s != k[:2] for s in ls) or any(s != k[:2] for s in ex):
            want.append(dict(release_year=rel, fips_st_cnty=k, key_state=k[:2], lookup_state=sorted(ls), extract_state=sorted(ex)))
    df = quality.state_code_check(layers.raw, layers.lookup)
    assert spark_bag(df) == bag_rows(want, df.columns)


def test_correction_diff(case, spark):
    layers, model, _ = case
    files = [dict(f, category=f["category"].lower()) for f in model["release_files"]]
    counts = Counter(l["file_id"] for l in model["extract_lines"])
    ok = [f for f in files if f["header_line"] is not None and counts[f["file_id"]] > 0
          and any(n.strip(" ").lower() == KEY for n in f["header_line"].split(","))]
    groups = defaultdict(list)
    for f in ok:
        groups[(f["release_label"], f["category"])].append(f)
    measures = brute.measures_of(model)
    want = []
    for (rel, cat), fs in groups.items():
        if len(fs) < 2:
            continue
        fs.sort(key=lambda f: (f["delivered_at"], f["file_id"]), reverse=True)
        new, old = fs[0], fs[1]

        def values(f):
            one = {**model, "release_files": [f]}
            rows = defaultdict(list)
            for l in brute.parsed(one):
                if l[KEY] is not None:
                    rows[l[KEY]].append(l)
            return rows

        nv, ov = values(new), values(old)
        for k in set(nv) | set(ov):
            if len(nv.get(k, [])) > 1 or len(ov.get(k, [])) > 1:
                continue
            for _, canonical in measures[cat]:
                a = ov[k][0]["measures"].get(canonical) if k in ov else None
                b = nv[k][0]["measures"].get(canonical) if k in nv else None
                kind = "added" if k not in ov else "removed" if k not in nv else "changed" if a != b else None
                if kind:
                    want.append(dict(release_label=rel, category=cat, fips_st_cnty=k, canonical_name=canonical, change_kind=kind, old_value=a, new_value=b))
    df = correction_diff(layers.inputs)
    assert spark_bag(df) == bag_rows(want, df.columns)


def test_header_drift(case):
    layers, model, _ = case
    man = brute.manifest(model)
    measures = brute.measures_of(model)
    want = []
    for rel in usable_releases(model):
        suffixes = next(m["year_suffixes"] for m in man if m["release_label"] == rel)
        for cat, ms in measures.items():
            f = next((m for m in man if m["release_label"] == rel and m["category"] == cat), None)
            for base, canonical in ms:
                if f is None or f["status"] != "ok":
                    want.append(dict(release_label=rel, category=cat, canonical_name=canonical, chosen_suffix=None, priority_rank=None, status="no_file", candidates=[]))
                    continue
                pos, _, suffix, _ = brute.resolve(f, measures)[base]
                names = [n.strip(" ").lower() for n in f["header_line"].split(",")]
                cands = sorted({n[len(base) + 1:] for n in names if n.startswith(base + "_") and len(n) == len(base) + 3 and n[-2:].isdigit()})
                rank = suffixes.index(suffix) + 1 if suffix is not None else None
                status = "unresolved" if suffix is None else "top" if rank == 1 else "fallback"
                want.append(dict(release_label=rel, category=cat, canonical_name=canonical, chosen_suffix=suffix, priority_rank=rank, status=status, candidates=cands))
    df = header_drift(layers.extracts.usable, layers.extracts.manifest, layers.inputs.measure_map)
    assert spark_bag(df) == bag_rows(want, df.columns)


def test_row_reconciliation_and_unpivot(case):
    layers, model, fact = case
    raw = brute.raw_rows(model)
    man = brute.manifest(model)
    want = []
    for rel in usable_releases(model):
        lines = {c: next((m["line_count"] for m in man if m["release_label"] == rel and m["category"] == c and m["status"] == "ok"), None) for c in ("hp", "hf", "pop")}
        r = [x for x in raw if x["release_year"] == rel]
        f = [x for x in fact if x["release_year"] == rel]
        want.append(dict(release_label=rel, hp_lines=lines["hp"], hf_lines=lines["hf"], pop_lines=lines["pop"], raw_rows=len(r), panel_rows=len(r),
                         fact_rows=len(f), null_key_rows=sum(1 for x in r if x[KEY] is None), unmatched_rows=sum(1 for x in f if x["county_name"] is None),
                         extra_lookup_rows=len(f) - len(r)))
    df = quality.row_reconciliation(layers.extracts, layers.raw, layers.panel, layers.fact)
    assert spark_bag(df) == bag_rows(want, df.columns)

    long = [
        dict(fips_st_cnty=r[KEY], release_year=r["release_year"], canonical_name=m, value=r[m])
        for r in raw for m in analytics_measures() if r.get(m) is not None
    ]
    df = quality.panel_unpivot(layers.panel)
    assert spark_bag(df) == bag_rows(long, df.columns)


def analytics_measures():
    from driftpanel.schema import STAGING_MEASURES

    return STAGING_MEASURES


def test_wide_csv_scan_and_geography(case):
    layers, model, _ = case
    man = {m["file_id"]: m for m in brute.manifest(model) if m["status"] == "ok"}
    measures = brute.measures_of(model)
    want = []
    for line in model["extract_lines"]:
        m = man.get(line["file_id"])
        if m is None:
            continue
        fields, _ = brute.split_fields(line["line"])
        for field, (pos, _, _, _) in brute.resolve(m, measures).items():
            if pos is not None:
                cell = brute.unquote(fields[pos - 1]) if pos <= len(fields) else None
                want.append(dict(file_id=line["file_id"], line_id=line["line_id"], field=field, cell=cell))
    df = layers.extracts.csv_cells()
    assert spark_bag(df) == bag_rows(want, df.columns)

    geo = [dict(l, **{KEY: l[KEY]}) for l in brute.parsed(model) if l["category"] == "hp"]
    df = layers.extracts.geography()
    assert spark_bag(df) == bag_rows(geo, df.columns)


def test_measure_completeness(case):
    layers, model, _ = case
    from driftpanel.schema import STAGING_MEASURES

    raw = brute.raw_rows(model)
    man = brute.manifest(model)
    measures = brute.measures_of(model)
    resolved = set()
    for m in man:
        if m["status"] == "ok":
            for base, (pos, _, _, canonical) in brute.resolve(m, measures).items():
                if pos is not None:
                    resolved.add((m["release_label"], canonical))
    want = []
    for rel in usable_releases(model):
        rows = [r for r in raw if r["release_year"] == rel]
        for c in STAGING_MEASURES:
            filled = sum(1 for r in rows if r.get(c) is not None)
            want.append(dict(release_year=rel, canonical_name=c, panel_rows=len(rows), filled=filled,
                             null_share=(len(rows) - filled) / len(rows) if rows else None, resolved=(rel, c) in resolved))
    df = quality.measure_completeness(layers.panel, layers.extracts.resolution)
    assert spark_bag(df) == bag_rows(want, df.columns)


def pearson(xs, ys):
    n = len(xs)
    if n < 2:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    vx = sum((x - mx) ** 2 for x in xs)
    vy = sum((y - my) ** 2 for y in ys)
    if vx == 0 or vy == 0:
        return None
    return sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(vx * vy)


def test_approximate_reports_stay_in_bounds(case):
    layers, _, fact = case
    groups = defaultdict(list)
    for f in fact:
        if f[RATE] is not None and f["state_fips_code"] is not None:
            groups[(f["state_fips_code"], f["release_year"])].append(f[RATE])
    got = analytics.approx_rate_quantiles(layers.fact).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.state_fips_code, r.release_year)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(1 for x in values if x < v) <= math.ceil((q + 0.01) * n)
            assert sum(1 for x in values if x <= v) >= math.floor((q - 0.01) * n)

    exact = defaultdict(set)
    rows = Counter()
    for f in fact:
        if f[KEY] is not None:
            exact[(f["state_fips_code"], f["release_year"])].add(f[KEY])
            rows[(f["state_fips_code"], f["release_year"])] += 1
    for r in analytics.approx_distinct_counties(layers.fact).collect():
        k = (r.state_fips_code, r.release_year)
        assert abs(r.approx_counties - len(exact[k])) <= 0.05 * len(exact[k])
        assert r.fact_rows == rows[k]


def test_provider_gap_to_target(case):
    import math as _m

    layers, _, fact = case
    by_release = defaultdict(list)
    for f in fact:
        by_release[f["release_year"]].append(f)
    targets = {r: pooled(rows, "total_primary_care_providers") for r, rows in by_release.items()}
    got = analytics.provider_gap_to_target(layers.fact).collect()
    assert len(got) == len(fact)
    for r in got:
        t = targets[r.release_year]
        assert r.target_rate == t
        if r.population is None or r.population <= 0 or t is None:
            assert r.providers_needed is None
        else:
            need = max(0, _m.ceil(t * r.population / 10000 - r.total_primary_care_providers))
            assert r.providers_needed == need


PLANNING = (
    "fips_st_cnty string, county_name string, state_fips_code string, release_year string, primary_care_mds decimal(38,9), "
    "primary_care_dos decimal(38,9), population decimal(38,9), population_65plus decimal(38,9), total_primary_care_providers decimal(38,9), "
    "primary_care_providers_per_10k decimal(19,2), pct_below_poverty decimal(38,9), pct_uninsured_under65 decimal(38,9), "
    "unemployment_rate decimal(38,9), median_household_income decimal(38,9)"
)
