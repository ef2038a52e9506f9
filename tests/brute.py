"""A plain-Python model of the panel rules, written independently of the Spark code.

It reads the input tables with pyarrow and applies each rule row by row, the slow and
obvious way: a character-level CSV splitter, ``decimal`` arithmetic for values and rates,
and nested loops for the joins. Tests compare the Spark jobs with it on small tables.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow.parquet as pq

KEY = "fips_st_cnty"
GEOGRAPHY = ["st_name", "st_name_abbrev", "cnty_name", "fips_st", "fips_cnty"]
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
NINE = Decimal("0.000000001")
CENT = Decimal("0.01")


def load(folder: str) -> dict[str, list[dict]]:
    names = ["release_files", "extract_lines", "measure_map", "area_codes"]
    return {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names}


def split_fields(line: str) -> tuple[list[str], bool]:
    """Fields split at commas outside quotes; also whether a quote is left open."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields, quoted


def unquote(field: str) -> str:
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        return field[1:-1].replace('""', '"')
    return field


def strip(text: str) -> str:
    return text.strip()


def normalize_key(raw: str | None) -> str | None:
    if raw is None:
        return None
    s = strip(raw)
    if s == "":
        return None
    return s.rjust(5, "0") if len(s) < 5 else s


def parse_value(cell: str | None) -> Decimal | None:
    if cell is None:
        return None
    s = strip(cell)
    if not NUMBER.fullmatch(s):
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        d = Decimal(s)
        if d.adjusted() > 60:
            return None
        q = d.quantize(NINE, rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 29:
        return None
    return q


def rate(count: Decimal, population: Decimal | None) -> Decimal | None:
    if population is None or population <= 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        q = (count / population).quantize(NINE, rounding=ROUND_HALF_UP)
        return (q * 10000).quantize(CENT, rounding=ROUND_HALF_UP)


def manifest(t: dict[str, list[dict]]) -> list[dict]:
    latest: dict[tuple, dict] = {}
    for f in t["release_files"]:
        k = (f["release_label"], f["category"].lower())
        if k not in latest or (f["delivered_at"], f["file_id"]) > (latest[k]["delivered_at"], latest[k]["file_id"]):
            latest[k] = f
    counts = Counter(l["file_id"] for l in t["extract_lines"])
    rows = []
    for (release, category), f in latest.items():
        h = f["header_line"]
        if h is None:
            status = "missing"
        elif not any(n.strip(" ").lower() == KEY for n in h.split(",")):
            status = "no_key"
        elif counts[f["file_id"]] == 0:
            status = "empty"
        else:
            status = "ok"
        rows.append(
            dict(
                release_label=release, category=category, file_id=f["file_id"], status=status,
                header_width=None if h is None else len(h.split(",")), line_count=counts[f["file_id"]],
                year_suffixes=list(f["year_suffixes"]), header_line=h,
            )
        )
    usable = {r["release_label"] for r in rows if r["status"] == "ok"}
    for r in rows:
        r["release_usable"] = r["release_label"] in usable
    return rows


def measures_of(t) -> dict[str, list[tuple[str, str]]]:
    out = defaultdict(list)
    for m in t["measure_map"]:
        out[m["category"].lower()].append((m["base_name"], m["canonical_name"]))
    return out


def resolve(file: dict, measures: dict) -> dict[str, tuple[int | None, str | None, str | None, str]]:
    """field -> (position, header, suffix, canonical)."""
    names = file["header_line"].split(",")
    first_seen: dict[str, int] = {}
    for i, n in enumerate(names, start=1):
        first_seen.setdefault(n, i)
    candidates = [(pos, n.strip(" ").lower(), n) for n, pos in first_seen.items()]

    def last_match(target: str):
        hits = [(pos, raw) for pos, name, raw in candidates if name == target]
        return max(hits) if hits else None

    out = {}
    wanted = [KEY] + (GEOGRAPHY if file["category"] == "hp" else [])
    for w in wanted:
        hit = last_match(w)
        out[w] = (hit[0], hit[1], None, w) if hit else (None, None, None, w)
    for base, canonical in measures.get(file["category"], []):
        out[base] = (None, None, None, canonical)
        for s in file["year_suffixes"]:
            hit = last_match(f"{base}_{s}")
            if hit:
                out[base] = (hit[0], hit[1], s, canonical)
                break
    return out


def parsed(t) -> list[dict]:
    """Per usable line: ids, raw key, key, geography, measures (by canonical name)."""
    man = manifest(t)
    measures = measures_of(t)
    files = {r["file_id"]: r for r in man if r["status"] == "ok"}
    res = {fid: resolve(f, measures) for fid, f in files.items()}
    out = []
    for line in t["extract_lines"]:
        f = files.get(line["file_id"])
        if f is None:
            continue
        fields, _ = split_fields(line["line"])
        r = res[line["file_id"]]

        def cell(field):
            pos = r[field][0]
            if pos is None or pos > len(fields):
                return None
            return unquote(fields[pos - 1])

        row = dict(
            file_id=line["file_id"], line_id=line["line_id"], release_label=f["release_label"],
            category=f["category"], raw_key=cell(KEY), line=line["line"],
        )
        row[KEY] = normalize_key(row["raw_key"])
        for g in GEOGRAPHY:
            c = cell(g) if g in r else None
            row[g] = None if c is None or strip(c) == "" else strip(c)
        row["measures"] = {r[b][3]: parse_value(cell(b)) for b, _ in measures.get(f["category"], []) if r[b][0] is not None}
        out.append(row)
    return out


def paired(t) -> list[dict]:
    lines = parsed(t)
    by = defaultdict(lambda: defaultdict(list))
    unkeyed = []
    for l in lines:
        if l[KEY] is None:
            unkeyed.append(l)
        else:
            by[(l["release_label"], l[KEY])][l["category"]].append(l)
    rows = []
    for (release, key), cats in by.items():
        for hp in cats.get("hp") or [None]:
            for hf in cats.get("hf") or [None]:
                for pop in cats.get("pop") or [None]:
                    rows.append(dict(release_label=release, key=key, hp=hp, hf=hf, pop=pop))
    for l in unkeyed:
        rows.append(dict(release_label=l["release_label"], key=None, **{c: (l if l["category"] == c else None) for c in ("hp", "hf", "pop")}))
    return rows


def raw_rows(t) -> list[dict]:
    measures = measures_of(t)
    out = []
    for p in paired(t):
        row = {KEY: p["key"], "release_year": p["release_label"]}
        for g in GEOGRAPHY:
            row[g] = p["hp"][g] if p["hp"] else None
        for cat, ms in measures.items():
            for _, canonical in ms:
                line = p[cat]
                row[canonical] = line["measures"].get(canonical) if line else None
        out.append(row)
    return out


def fact_rows(t) -> list[dict]:
    lookup = defaultdict(list)
    for a in t["area_codes"]:
        if a["summary_level"] == "050":
            lookup[a["county_fips_code"]].append((a["area_name"], a["state_fips_code"]))
    out = []
    for r in raw_rows(t):
        total = sum((r[c] or Decimal(0)) for c in ("primary_care_mds", "primary_care_dos", "nurse_practitioners", "physician_assistants"))
        base = dict(r)
        base["total_primary_care_providers"] = total
        base["primary_care_providers_per_10k"] = rate(total, r["population"])
        key = r[KEY]
        matches = lookup.get(key.rjust(5, "0") if key is not None and len(key) < 5 else key, []) if key is not None else []
        for name, state in matches or [(None, None)]:
            out.append(dict(base, county_name=name, state_fips_code=state))
    return out
