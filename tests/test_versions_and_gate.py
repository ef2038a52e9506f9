"""The fact's history reproduces every day's fact; the gate keeps poor builds out."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import functions as F

from driftpanel.plans import catalog, gate, refresh
from driftpanel.plans.catalog import Destination
from driftpanel.queries import Layers
from driftpanel.schema import FACT_COLUMNS
from driftpanel.sources.tables import Inputs, read_inputs


def rows(df):
    return Counter(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_gate_keeps_the_fact_of_a_release_that_lost_its_counties(spark, sample_dir, caplog):
    inputs = read_inputs(spark, sample_dir)
    # Made up for the test: a late professions file of the first release with its first line alone.
    first = inputs.release_files.where("release_label = '2022-2023'")
    sent = F.lit("2026-01-01 00:00:00+00:00").cast("timestamp").cast(inputs.release_files.schema["delivered_at"].dataType)
    late = first.withColumn("file_id", F.col("file_id") + 90_000).withColumn("delivered_at", sent)
    ids = first.select("file_id")
    kept = inputs.extract_lines.join(ids, "file_id").groupBy("file_id").agg(F.min_by("line", "line_id").alias("line"), F.min("line_id").alias("line_id"))
    more = kept.select((F.col("file_id") + 90_000).alias("file_id"), "line_id", "line")
    poor = Inputs(first.unionByName(late), inputs.extract_lines.unionByName(more), inputs.measure_map, inputs.area_codes)
    dest = Destination.fresh(spark, "test-gate")
    with caplog.at_level(logging.WARNING, logger="driftpanel"):
        got = sorted(gate.gated_refresh(spark, poor, dest).collect())
    new = [r for r in got if r.file_id > 90_000]
    assert len(got) == 6 and not new[-1].accepted and new[-1].kept_share < 0.9
    good = [r for r in got if r.accepted]
    assert good and all(r.computable_share >= 0.5 and (r.kept_share is None or r.kept_share >= 0.9) for r in good)
    last = Layers.of(Inputs(first, inputs.extract_lines, inputs.measure_map, inputs.area_codes)).fact
    assert {r[0] for r in catalog.read_fact_table(spark, dest).select("fips_st_cnty").collect()} == {r[0] for r in last.select("fips_st_cnty").collect()}
    assert sum("stays as it was" in m for m in caplog.messages) == len([r for r in got if not r.accepted and r.computable_share is not None])
    aside = spark.read.parquet(f"{dest.root}/rejected")
    assert {r.file_id for r in aside.select("file_id").distinct().collect()} == {r.file_id for r in got if not r.accepted}
