"""Publishing jobs: reruns, partial rebuilds, late corrections, restarts, views and streams."""

from __future__ import annotations

import logging
import shutil
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftpanel.schema import DEFAULT_CORRECTION_CUTOFF, FACT_COLUMNS, RAW_COLUMNS, RELEASE
from driftpanel.plans import catalog, publish, record, refresh
from driftpanel.plans.catalog import Destination
from driftpanel.plans.publish import publish_releases
from driftpanel.queries import Layers
from driftpanel.sources.tables import Inputs, read_inputs


def rows(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return read_inputs(spark, sample_dir)


@pytest.fixture(scope="module")
def expected_fact(inputs):
    return rows(Layers.of(inputs).fact, FACT_COLUMNS)


@pytest.fixture(scope="module")
def expected_raw(inputs):
    return rows(Layers.of(inputs).raw, RAW_COLUMNS)


def test_full_refresh_twice_changes_nothing(spark, inputs, expected_fact, expected_raw):
    dest = Destination.fresh(spark, "test-rerun")
    first = rows(refresh.full_refresh(spark, inputs, dest))
    raw_first = rows(catalog.read_release_partitions(spark, dest))
    tables_first = rows(catalog.table_sizes(spark, dest, catalog.release_tables(spark, dest)))
    assert first == expected_fact
    assert raw_first == expected_raw
    second = rows(refresh.full_refresh(spark, inputs, dest))
    assert second == first
    assert rows(catalog.read_release_partitions(spark, dest)) == raw_first
    assert rows(catalog.table_sizes(spark, dest, catalog.release_tables(spark, dest))) == tables_first
    for name in catalog.release_tables(spark, dest):
        assert len(spark.table(dest.table(name)).columns) == 25


def test_view_and_table_hold_the_same_rows(spark, inputs, expected_fact):
    dest = Destination.fresh(spark, "test-views")
    refresh.refresh(spark, inputs, dest)
    assert rows(spark.table(dest.fact_view), FACT_COLUMNS) == rows(catalog.read_fact_table(spark, dest))
    assert rows(spark.table(dest.fact_view), FACT_COLUMNS) == expected_fact


def test_view_follows_release_table_changes(spark, inputs):
    dest = Destination.fresh(spark, "test-view-live")
    result = refresh.refresh(spark, inputs, dest, stop_after="views")
    label = result.built[0]
    before = spark.table(dest.fact_view).where(F.col(RELEASE) == label).count()
    kept = catalog.read_release_partitions(spark, dest, label).limit(1)
    kept.write.mode("overwrite").saveAsTable(dest.table(dest.release_table_name(label)))
    after = spark.table(dest.fact_view).where(F.col(RELEASE) == label).count()
    assert before > 1 and 1 <= after < before


def test_single_release_rebuild_leaves_other_releases(spark, inputs, expected_fact):
    dest = Destination.fresh(spark, "test-single")
    built = refresh.refresh(spark, inputs, dest).built
    label, others = built[-1], built[:-1]
    raw_before = rows(catalog.read_release_partitions(spark, dest).where(F.col(RELEASE).isin(others)))
    fact_before = rows(catalog.read_fact_table(spark, dest).where(F.col(RELEASE).isin(others)))
    got = rows(refresh.single_release_rebuild(spark, inputs, dest, label))
    assert got == Counter({r: n for r, n in expected_fact.items() if r[3] == label})
    assert rows(catalog.read_release_partitions(spark, dest).where(F.col(RELEASE).isin(others))) == raw_before
    assert rows(catalog.read_fact_table(spark, dest).where(F.col(RELEASE).isin(others))) == fact_before


def test_rebuilding_an_unusable_release_keeps_its_output(spark, inputs, caplog):
    dest = Destination.fresh(spark, "test-unusable")
    refresh.refresh(spark, inputs, dest)
    before = rows(catalog.read_fact_table(spark, dest))
    with caplog.at_level(logging.WARNING, logger="driftpanel"):
        got = refresh.single_release_rebuild(spark, inputs, dest, "2021-2022")
    assert got.count() == 0
    assert rows(catalog.read_fact_table(spark, dest)) == before
    assert any("2021-2022" in m for m in caplog.messages)


def test_dropped_release_keeps_its_partition(spark, inputs):
    dest = Destination.fresh(spark, "test-keep")
    built = refresh.refresh(spark, inputs, dest).built
    gone = built[0]
    before = rows(catalog.read_release_partitions(spark, dest, gone))
    without = Inputs(
        inputs.release_files.where(F.col("release_label") != gone), inputs.extract_lines, inputs.measure_map, inputs.area_codes
    )
    refresh.refresh(spark, without, dest)
    assert rows(catalog.read_release_partitions(spark, dest, gone)) == before
    assert catalog.read_fact_table(spark, dest).where(F.col(RELEASE) == gone).count() > 0


def test_late_correction_matches_a_fresh_refresh(spark, inputs, expected_fact):
    dest = Destination.fresh(spark, "test-late")
    refresh.refresh(spark, inputs.delivered_by(DEFAULT_CORRECTION_CUTOFF), dest)
    early = rows(catalog.read_fact_table(spark, dest))
    changed = refresh.releases_with_new_deliveries(spark, inputs, dest)
    assert changed == ["2023-2024"]
    got = rows(refresh.late_correction_refresh(spark, inputs, Destination.fresh(spark, "test-late2"), DEFAULT_CORRECTION_CUTOFF))
    assert got == expected_fact
    assert early != got


@pytest.mark.parametrize("stop", ["releases", "tables", "views"])
def test_a_correction_survives_a_stop(spark, inputs, expected_fact, stop):
    dest = Destination.fresh(spark, f"test-late-{stop}")
    refresh.refresh(spark, inputs.delivered_by(DEFAULT_CORRECTION_CUTOFF), dest)
    refresh.refresh(spark, inputs, dest, releases=["2023-2024"], stop_after=stop)
    outstanding = refresh.releases_with_new_deliveries(spark, inputs, dest)
    assert outstanding == ["2023-2024"]
    refresh.refresh(spark, inputs, dest, releases=outstanding)
    assert rows(catalog.read_fact_table(spark, dest)) == expected_fact


def forget_catalog(spark, dest):
    """What a new process with an empty catalog knows of a destination: nothing."""
    spark.sql(f"DROP DATABASE `{dest.database}` CASCADE")


def test_new_process_refreshes_one_release_and_keeps_the_others(spark, inputs, expected_fact):
    dest = Destination.fresh(spark, "test-new-process")
    refresh.refresh(spark, inputs.delivered_by(DEFAULT_CORRECTION_CUTOFF), dest)
    forget_catalog(spark, dest)
    outstanding = refresh.releases_with_new_deliveries(spark, inputs, dest)
    refresh.refresh(spark, inputs, dest, releases=outstanding)
    assert rows(catalog.read_fact_table(spark, dest)) == expected_fact
    forget_catalog(spark, dest)
    catalog.attach_tables(spark, dest)
    assert catalog.release_tables(spark, dest) == ["raw_2022_2023", "raw_2023_2024", "raw_2024_2025"]
    assert rows(catalog.read_fact_table(spark, dest)) == expected_fact


def test_replaced_copies_take_the_room_of_two(spark):
    dest = Destination.fresh(spark, "test-room")
    catalog.ensure_database(spark, dest)
    for turn in range(5):
        catalog.replace_table(spark, spark.range(turn, turn + 2).withColumnRenamed("id", f"n{turn}"), dest, "numbers")
        assert [r[0] for r in spark.table(dest.table("numbers")).orderBy(f"n{turn}").collect()] == [turn, turn + 1]
    assert sorted(p.name for p in Path(dest.tables_path.removeprefix("file:") + "/numbers").iterdir()) == ["0", "1"]


def test_a_stopped_record_write_leaves_the_copy_before_it(spark):
    root = Destination.fresh(spark, "test-record").root
    for folder in ("t/0", "t/1"):
        record.record_copy(spark, root, "t", folder)
    newest = Path(root.removeprefix("file:")) / "current-0.json"
    newest.write_text(newest.read_text()[:20])
    Path(newest.parent / ".current-0.json.crc").unlink()
    assert record.read_record(spark, root) == {"t": {"folder": "t/0"}}


def test_joining_the_stored_fact_on_its_county_moves_no_fact_rows(spark, inputs):
    dest = Destination.fresh(spark, "test-buckets")
    refresh.refresh(spark, inputs, dest)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = catalog.read_fact_table(spark, dest)
        other = spark.range(100_000).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("code"), "id")
        plan = stored.join(other, stored["fips_st_cnty"] == other["code"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(code") == 1 and "Exchange hashpartitioning(fips_st_cnty" not in plan


def test_unusable_release_writes_nothing_on_a_fresh_destination(spark, inputs):
    dest = Destination.fresh(spark, "test-nothing")
    assert refresh.single_release_rebuild(spark, inputs, dest, "2021-2022").count() == 0
    assert not Path(dest.root.removeprefix("file:")).exists()


def test_restart_without_the_catalog_of_the_stopped_process(spark, inputs, expected_fact):
    dest = Destination.fresh(spark, "test-restart-new")
    refresh.refresh(spark, inputs, dest, stop_after="tables")
    for name in catalog.release_tables(spark, dest):
        spark.sql(f"DROP TABLE {dest.table(name)}")
    assert rows(refresh.full_refresh(spark, inputs, dest)) == expected_fact


@pytest.mark.parametrize("stop", refresh.STEPS)
def test_restart_after_a_stop(spark, inputs, expected_fact, stop):
    dest = Destination.fresh(spark, f"test-restart-{stop}")
    assert rows(refresh.restarted_refresh(spark, inputs, dest, stop)) == expected_fact
    assert sorted(catalog.release_tables(spark, dest)) == ["raw_2022_2023", "raw_2023_2024", "raw_2024_2025"]


def test_unwritable_destination_raises(spark, inputs):
    blocker = Path(tempfile.mkdtemp(prefix="driftpanel-block-")) / "file"
    blocker.write_text("not a folder")
    with pytest.raises(Exception):
        refresh.refresh(spark, inputs, Destination.at(f"file://{blocker}/dest", "panel_unwritable"), stop_after="releases")


def test_publish_without_location_warns_and_returns_nothing(spark, inputs, caplog):
    dest = Destination.fresh(spark, "test-publish")
    result = refresh.refresh(spark, inputs, dest, stop_after="releases")
    with caplog.at_level(logging.WARNING, logger="driftpanel"):
        out = publish_releases(spark, dest, result.built, None)
    assert out.count() == 0 and tuple(out.columns) == RAW_COLUMNS
    assert any("publish" in m for m in caplog.messages)


def test_publish_writes_one_folder_per_release(spark, inputs, expected_raw):
    dest = Destination.fresh(spark, "test-publish2")
    result = refresh.refresh(spark, inputs, dest, stop_after="releases")
    remote = f"{dest.root}/remote"
    publish_releases(spark, dest, result.built, remote)
    again = publish_releases(spark, dest, result.built, remote)
    assert rows(again) == expected_raw
    assert sorted(p.name for p in Path(remote.removeprefix("file:") + "/raw").iterdir()) == ["2022_2023", "2023_2024", "2024_2025"]


def test_a_stopped_publication_leaves_the_copy_before_it(spark, inputs, expected_raw):
    dest = Destination.fresh(spark, "test-publish-stop")
    built = refresh.refresh(spark, inputs, dest, stop_after="releases").built
    remote = f"{dest.root}/remote"
    publish.publish_releases(spark, dest, built, remote)
    unwritable = catalog.read_release_partitions(spark, dest, built[0]).withColumn("fips_st_cnty", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        publish.publish_copy(spark, unwritable, remote, built[0])
    assert rows(publish.read_published(spark, remote)) == expected_raw
