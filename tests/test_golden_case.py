"""A seven-county release built from hand-written CSV lines, through to the fact.

Every value here is made up for the test. ``999`` marks columns that must lose the suffix
contest; dots and blanks are missing values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from driftpanel.schema import STAGING_MEASURES
from driftpanel.queries import Layers
from driftpanel.sources.tables import Inputs

SUFFIXES = ["22", "21", "23", "20"]

HP = [
    "FIPS_ST_CNTY ,cnty_name,md_nf_prim_care_pc_excl_rsdnt_21,MD_NF_PRIM_CARE_PC_EXCL_RSDNT_22,do_nf_prim_care_pc_excl_rsdnt_21,np_npi_23,np_npi_21,pa_npi_20,unused_22",
    "01001, Alder ,999,40,5,999,20,10,x",
    "02013,Birch,999,.,,999, 10 ,.,x",
    "35013,Cañada,999,.,.,999,.,.,x",
    "41027,Elm,999,1,0,999,1,0,x",
    "41065,Fir,999,1,0,999,0,0,x",
    "48301,Gum,999,3,0,999,0,0,x",
]
HF = [
    "fips_st_cnty,fedly_qualfd_hlth_ctr_22,stgh_hosp_beds_22,stgh_21",
    "1001,2,85,1",
    "41027,1,25,1",
    "72001,4,.,0",
]
POP = [
    "fips_st_cnty,popn_est_ge65_22,popn_est_22,pers_lt_fpl_pct_21",
    "01001,9000,58000,11.4",
    "02013,300,3000,.",
    "35013,800,5000,22.1",
    "41027,700,4111,9.5",
    "41065,12000,80000,13.0",
    "48301,0,0,",
]
LOOKUP = [
    ("050", "01001", "01", "Alder County"),
    ("050", "02013", "02", "Birch Borough"),
    ("050", "35013", "35", "Cañada County"),
    ("050", "41027", "41", "Elm County"),
    ("050", "48301", "48", "Gum County"),
    ("050", "72001", "72", "Hazel Municipio"),
    ("061", "01001", "01", "Alder Township"),
    ("040", "41000", "41", "Some State"),
]
MEASURES = [
    ("md_nf_prim_care_pc_excl_rsdnt", "hp", "primary_care_mds"),
    ("do_nf_prim_care_pc_excl_rsdnt", "hp", "primary_care_dos"),
    ("np_npi", "hp", "nurse_practitioners"),
    ("pa_npi", "hp", "physician_assistants"),
    ("dent_nf_prvprac", "hp", "dentists_private_practice"),
    ("md_nf_psych_all_pc", "hp", "psychiatrists"),
    ("fedly_qualfd_hlth_ctr", "hf", "fqhcs"),
    ("comn_hlth_ctr_grants_only", "hf", "community_health_centers"),
    ("stgh", "hf", "short_term_gen_hospitals"),
    ("stgh_hosp_beds", "hf", "hospital_beds"),
    ("critcl_access_hosp", "hf", "critical_access_hospitals"),
    ("rural_hlth_clincs", "hf", "rural_health_clinics"),
    ("popn_est", "pop", "population"),
    ("popn_est_ge65", "pop", "population_65plus"),
    ("pers_lt_fpl_pct", "pop", "pct_below_poverty"),
    ("pers_noins_lt65_pct", "pop", "pct_uninsured_under65"),
    ("medn_hhi_saipe", "pop", "median_household_income"),
    ("unemply_rate_ge16", "pop", "unemployment_rate"),
]

EXPECTED = {
    "01001": ("Alder County", "75", "2", "58000", "12.93"),
    "02013": ("Birch Borough", "10", None, "3000", "33.33"),
    "35013": ("Cañada County", "0", None, "5000", "0.00"),
    "41027": ("Elm County", "2", "1", "4111", "4.87"),
    "41065": (None, "1", None, "80000", "0.13"),
    "48301": ("Gum County", "3", None, "0", None),
    "72001": ("Hazel Municipio", "0", "4", None, None),
}


def golden_inputs(spark, files=(("hp", HP), ("hf", HF), ("pop", POP))):
    at = dt.datetime(2023, 1, 17, 10, 0)
    manifest, lines = [], []
    for i, (category, text) in enumerate(files, start=1):
        manifest.append((i, "2022-2023", category.upper(), f"{category}.csv", SUFFIXES, text[0], "ISO-8859-1", at + dt.timedelta(minutes=i)))
        lines += [(i, n, line) for n, line in enumerate(text[1:], start=1)]
    return Inputs(
        spark.createDataFrame(
            manifest,
            "file_id bigint, release_label string, category string, file_path string, year_suffixes array<string>, "
            "header_line string, encoding string, delivered_at timestamp",
        ),
        spark.createDataFrame(lines, "file_id bigint, line_id bigint, line string"),
        spark.createDataFrame(MEASURES, "base_name string, category string, canonical_name string"),
        spark.createDataFrame(LOOKUP, "summary_level string, county_fips_code string, state_fips_code string, area_name string"),
    )


def d(text):
    return None if text is None else Decimal(text)


def test_golden_fact(spark):
    fact = Layers.of(golden_inputs(spark)).fact
    got = {
        r.fips_st_cnty: (r.county_name, r.total_primary_care_providers, r.fqhcs, r.population, r.primary_care_providers_per_10k)
        for r in fact.collect()
    }
    want = {k: (v[0], d(v[1]), d(v[2]), d(v[3]), d(v[4])) for k, v in EXPECTED.items()}
    assert got == want
    assert fact.count() == 7


def test_unresolved_measures_are_typed_nulls(spark):
    layers = Layers.of(golden_inputs(spark))
    panel = layers.panel
    assert [f.dataType.simpleString() for f in panel.schema.fields if f.name in STAGING_MEASURES] == ["decimal(38,9)"] * 18
    assert panel.where("psychiatrists IS NOT NULL").count() == 0


def test_header_order_and_case_do_not_change_results(spark):
    def shuffle(text):
        rows = [line.split(",") for line in text]
        order = list(range(len(rows[0])))[::-1]
        head = [rows[0][i].upper() for i in order]
        return [",".join(head)] + [",".join(r[i] for i in order) for r in rows[1:]]

    base = Layers.of(golden_inputs(spark)).fact
    flipped = Layers.of(golden_inputs(spark, (("hp", shuffle(HP)), ("hf", shuffle(HF)), ("pop", shuffle(POP))))).fact
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, flipped.collect()))


def test_professions_without_geography_give_the_same_fact(spark):
    bare = [",".join(c for i, c in enumerate(line.split(",")) if i != 1) for line in HP]
    with_geo = Layers.of(golden_inputs(spark)).fact
    without = Layers.of(golden_inputs(spark, (("hp", bare), ("hf", HF), ("pop", POP)))).fact
    assert sorted(map(tuple, with_geo.collect())) == sorted(map(tuple, without.collect()))


@pytest.mark.parametrize("category", ["hf", "pop"])
def test_duplicate_keys_multiply(spark, category):
    files = {"hp": HP, "hf": HF, "pop": POP}
    files[category] = files[category] + [files[category][1]]
    fact = Layers.of(golden_inputs(spark, tuple(files.items()))).fact
    assert fact.where("fips_st_cnty = '01001'").count() == 2
