"""Measures by year, gap filling, the county dimension, CSV files on disk and scheduled refreshes.

Every CSV value here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from driftpanel.operators.counties import county_dimension, gap_filled_access
from driftpanel.operators.extracts import Extracts
from driftpanel.operators.years import calendar_year_access, measurement_year_panel
from driftpanel.plans import catalog, refresh
from driftpanel.plans.catalog import Destination
from driftpanel.queries import Layers
from driftpanel.schema import FACT_COLUMNS, column_type
from driftpanel.sources.csv_files import csv_inputs
from driftpanel.sources.tables import read_inputs
from test_golden_case import HF, HP, POP, golden_inputs


def test_measures_keep_the_year_they_describe(spark):
    panel = measurement_year_panel(Extracts.of(golden_inputs(spark)))
    got = {(r.canonical_name, r.measure_year): r.value for r in panel.where("fips_st_cnty = '01001'").collect()}
    assert got[("primary_care_mds", 2021)] == 999 and got[("primary_care_mds", 2022)] == 40
    assert got[("nurse_practitioners", 2021)] == 20 and got[("nurse_practitioners", 2023)] == 999
    assert ("nurse_practitioners", 2022) not in got
    assert panel.where("revised or stating_releases != 1").count() == 0


def test_calendar_years_need_every_count_and_the_year_before(spark):
    counts = {2019: 4, 2021: 1, 2022: 2}
    names = ("primary_care_mds", "primary_care_dos", "nurse_practitioners", "physician_assistants")
    rows = [("01001", n, year, Decimal(c)) for year, c in counts.items() for n in names]
    rows += [("01001", "population", year, Decimal(10_000)) for year in counts]
    rows += [("02013", "population", 2022, Decimal(5)), ("02013", "primary_care_mds", 2022, Decimal(5))]
    years = spark.createDataFrame(rows, "fips_st_cnty string, canonical_name string, measure_year int, value decimal(38,9)")
    got = [(r.measure_year, r.primary_care_providers_per_10k, r.rate_change) for r in calendar_year_access(years).orderBy("measure_year").collect()]
    assert got == [(2019, 16, None), (2021, 4, None), (2022, 8, 4)]


def test_gaps_are_filled_from_the_latest_release_that_agrees(spark):
    def row(release, mds, population):
        known = {"fips_st_cnty": "01001", "release_year": release, "primary_care_mds": mds, "population": population}
        known |= {"primary_care_dos": Decimal(1), "nurse_practitioners": Decimal(0)}
        known |= {"physician_assistants": Decimal(0)} if release != "2020" else {}
        return tuple(known.get(c) for c in FACT_COLUMNS)

    rows = [row("2020", Decimal(3), Decimal(100)), row("2021", Decimal(5), None), row("2022", Decimal(7), None), row("2022", Decimal(8), None), row("2023", None, None)]
    fact = spark.createDataFrame(rows, ", ".join(f"{c} {column_type(c)}" for c in FACT_COLUMNS))
    got = {r.release_year: r for r in gap_filled_access(fact).where("release_year != '2022'").collect()}
    assert gap_filled_access(fact).count() == 5
    assert got["2020"].filled_measures == [] and got["2020"].total_primary_care_providers is None
    assert got["2023"].filled_measures == ["population", "primary_care_mds"]
    assert got["2023"].primary_care_mds == 5 and got["2023"].primary_care_providers_per_10k == 600


def test_county_dimension_has_one_row_per_code(spark):
    inputs = golden_inputs(spark)
    extra = spark.createDataFrame([("050", "01001", "01", " Acorn County")], inputs.area_codes.schema)
    inputs = type(inputs)(inputs.release_files, inputs.extract_lines, inputs.measure_map, inputs.area_codes.union(extra))
    got = {r.fips_st_cnty: tuple(r)[1:] for r in county_dimension(Extracts.of(inputs)).collect()}
    assert got["01001"] == ("Acorn County", "gazetteer", ["Alder County"], "01")
    assert got["41065"] == ("Fir", "extract", [], "41")
    assert len(got) == 7


def test_csv_files_give_the_fact_of_the_stored_lines(spark, tmp_path):
    stored = golden_inputs(spark)
    hp = [line.replace(" Alder ", '"Alder, ""old"""') for line in HP]
    for name, text in (("hp", hp), ("hf", HF), ("pop", POP)):
        (tmp_path / f"{name}.csv").write_bytes(("\n".join(text) + "\n").encode("latin-1"))
    absent = stored.release_files.where("file_id = 1").withColumns({"file_id": F.lit(9).cast("long"), "release_label": F.lit("2030-2031"), "file_path": F.lit("no.csv")})
    listed = stored.release_files.union(absent).drop("header_line")
    layers = Layers.of(csv_inputs(listed, str(tmp_path), stored.measure_map, stored.area_codes))
    assert sorted(map(str, layers.fact.collect())) == sorted(map(str, Layers.of(stored).fact.collect()))
    names = {r.cnty_name for r in layers.raw.collect()}
    assert {'Alder, "old"', "Cañada"} <= names
    assert [r.status for r in layers.extracts.manifest.where("release_label = '2030-2031'").collect()] == ["missing"]


def test_scheduled_refreshes_replace_one_destination(spark, sample_dir):
    inputs, dest = read_inputs(spark, sample_dir), Destination.fresh(spark, "test-history")
    log = refresh.replay_deliveries(spark, inputs, dest).collect()
    last = max(r.run_date for r in log)
    actions = {r.release_label: r.action for r in log if r.run_date == last}
    assert actions == {"2021-2022": "kept", "2022-2023": "kept", "2023-2024": "built", "2024-2025": "kept"}
    assert [r.action for r in log if r.run_date == dt.date(2022, 1, 6)] == ["skipped"]
    fact = sorted(map(str, catalog.read_fact_table(spark, dest).collect()))
    assert fact == sorted(map(str, Layers.of(inputs).fact.select(*FACT_COLUMNS).collect()))
    refresh.refresh_day(spark, inputs, dest, last)
    assert sorted(refresh.refresh_history(spark, dest).collect()) == sorted(log)


def test_full_refresh_reports_what_it_read_and_loaded(spark):
    dest = Destination.fresh(spark, "test-audits")
    refresh.full_refresh(spark, golden_inputs(spark), dest)
    assert [tuple(r) for r in spark.table(dest.table("load_audit")).collect()] == [("raw_2022_2023", 7, 25)]
    assert {r.category: r.line_rows for r in spark.table(dest.table("ingest_audit")).collect()} == {"hp": 6, "hf": 3, "pop": 6}
