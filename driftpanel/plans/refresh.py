"""End-to-end refresh jobs: build releases, load tables, restack the panel, rebuild the fact.

Order of a full refresh:

1. scan the manifest, warn about skipped files, releases and unresolved measures;
2. build every usable release and replace its partition of the raw Parquet folder;
3. replace one catalog table per release from that folder, and the gazetteer table;
4. recreate the staging and fact views over the catalog;
5. rebuild the partitioned, clustered fact table from the fact view.

Each step replaces what it writes, so rerunning a refresh, or restarting one that stopped at
any point, ends with exactly the output of one uninterrupted run. A release that is unusable
in this run keeps its earlier partition and table, and still counts in the panel and fact.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftpanel.schema import RELEASE
from driftpanel.operators import quality
from driftpanel.operators.extracts import Extracts
from driftpanel.operators.joins import pair_categories, raw_release_rows
from driftpanel.plans import catalog
from driftpanel.plans.catalog import Destination
from driftpanel.sources.tables import Inputs, delivery_day, delivery_days

log = logging.getLogger("driftpanel")

STEPS = ("releases", "tables", "views", "fact")


@dataclass
class RefreshResult:
    """What a refresh did: releases built, tables loaded, where the output is, and each built
    release's rows, counted as they were written."""

    destination: Destination
    built: list[str]
    loaded: list[str]
    extracts: Extracts
    row_counts: dict[str, int] = field(default_factory=dict)

    def fact(self, spark: SparkSession) -> DataFrame:
        return catalog.read_fact_table(spark, self.destination)


def build_releases(inputs: Inputs, releases: list[str] | None = None) -> tuple[Extracts, list[str], DataFrame | None]:
    """Raw rows of the usable releases (optionally only ``releases``), lazily."""
    extracts = Extracts.of(inputs)
    extracts.warn()
    usable = extracts.usable_releases()
    targets = usable if releases is None else [r for r in releases if r in usable]
    for r in releases or []:
        if r not in usable:
            log.warning("release %s is not usable; its earlier output is kept", r)
    if not targets:
        return extracts, [], None
    if set(targets) != set(usable):
        extracts = extracts.only(targets)
    rows = raw_release_rows(pair_categories(extracts.narrow_lines(), extracts.measures()))
    return extracts, targets, rows


def record_builds(extracts: Extracts, dest: Destination, releases: list[str] | None) -> None:
    """Remember, per release that a refresh looked at, the newest delivery it has seen.

    That includes releases found to be unusable: they are outstanding again with their next delivery.
    """
    files = extracts.inputs.release_files
    seen = (
        (files if releases is None else files.where(F.col("release_label").isin(releases)))
        .groupBy("release_label")
        .agg(F.max("delivered_at").alias("built_through"))
        .withColumn(catalog.PARTITION, F.translate("release_label", "-", "_"))
    )
    seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(catalog.PARTITION).parquet(
        dest.build_log_path
    )


def build_log(spark: SparkSession, dest: Destination) -> DataFrame:
    try:
        return spark.read.parquet(dest.build_log_path).select("release_label", "built_through")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "release_label string, built_through timestamp")


def publish_views(spark: SparkSession, dest: Destination, area_codes: DataFrame) -> None:
    catalog.load_gazetteer(spark, dest, area_codes)
    catalog.create_staging_view(spark, dest)
    catalog.create_fact_view(spark, dest)


def refresh(
    spark: SparkSession,
    inputs: Inputs,
    dest: Destination,
    releases: list[str] | None = None,
    stop_after: str | None = None,
) -> RefreshResult:
    """Run the refresh for all usable releases, or only ``releases``, into ``dest``.

    With ``releases`` only those releases' raw partitions, tables and fact partitions are
    replaced; if none of them is usable, nothing is written. ``stop_after`` ends the run after one of ``STEPS``.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")
    extracts, built, rows = build_releases(inputs, releases)
    if releases is not None and not built:
        return RefreshResult(dest, [], [], extracts)
    catalog.ensure_database(spark, dest)
    catalog.attach_tables(spark, dest)
    result = RefreshResult(dest, built, [], extracts)
    if rows is not None:
        counts = Observation()
        per_release = [F.count(F.when(F.col(RELEASE) == r, F.lit(1))).alias(r) for r in built]
        catalog.write_release_partitions(rows.observe(counts, *per_release), dest)
        result.row_counts = counts.get
    if stop_after == "releases":
        return result
    result.loaded = [catalog.load_release_table(spark, dest, r) for r in built]
    catalog.register_releases(spark, dest)
    if stop_after == "tables":
        return result
    publish_views(spark, dest, inputs.area_codes)
    if stop_after == "views":
        return result
    if releases is None:
        catalog.write_fact_table(spark, dest)
    else:
        catalog.write_fact_table(spark, dest, built)
    # Only now: a run stopped before this point is found to be outstanding and done again.
    record_builds(extracts, dest, releases)
    return result


def full_refresh(spark: SparkSession, inputs: Inputs, dest: Destination, stop_after: str | None = None) -> DataFrame:
    """Rebuild everything, report what was read and loaded, and return the fact table's rows."""
    result = refresh(spark, inputs, dest, stop_after=stop_after)
    if result.built and stop_after is None:
        store_audits(spark, result)
    return catalog.read_fact_table(spark, dest)


def store_audits(spark: SparkSession, result: RefreshResult) -> None:
    """Keep the counts of a refresh in the tables ``ingest_audit`` and ``load_audit``, and log the latter."""
    dest = result.destination
    written = spark.createDataFrame(list(result.row_counts.items()), "release_label string, release_rows bigint")
    read = quality.ingest_audit(result.extracts, written)
    catalog.replace_table(spark, read, dest, "ingest_audit")
    catalog.replace_table(spark, catalog.table_sizes(spark, dest, result.loaded), dest, "load_audit")
    for table in spark.table(dest.table("load_audit")).collect():
        log.info("loaded %s: %s rows, %s columns", table.table_name, table.row_count, table.column_count)


def single_release_rebuild(spark: SparkSession, inputs: Inputs, dest: Destination, label: str) -> DataFrame:
    """Rebuild release ``label`` end to end and return its fact rows; other releases stay."""
    refresh(spark, inputs, dest, releases=[label])
    return catalog.read_fact_table(spark, dest).where(F.col(RELEASE) == label)


def releases_with_new_deliveries(spark: SparkSession, inputs: Inputs, dest: Destination) -> list[str]:
    """Releases that no refresh has finished with, or that have a delivery newer than it saw."""
    latest = inputs.release_files.groupBy("release_label").agg(F.max("delivered_at").alias("latest"))
    seen = F.col("built_through")
    stale = latest.join(build_log(spark, dest), "release_label", "left").where(seen.isNull() | (F.col("latest") > seen))
    return sorted(r.release_label for r in stale.select("release_label").collect())


def late_correction_refresh(spark: SparkSession, inputs: Inputs, dest: Destination, cutoff: str) -> DataFrame:
    """First build with deliveries up to ``cutoff``, then rebuild only releases with later ones."""
    refresh(spark, inputs.delivered_by(cutoff), dest)
    changed = releases_with_new_deliveries(spark, inputs, dest)
    log.warning("rebuilding releases with late deliveries: %s", ", ".join(changed) or "none")
    if changed:
        refresh(spark, inputs, dest, releases=changed)
    return catalog.read_fact_table(spark, dest)


HISTORY_SCHEMA = "run_date date, release_label string, new_files bigint, action string, raw_rows bigint, fact_rows bigint"


def refresh_day(spark: SparkSession, inputs: Inputs, dest: Destination, day: date) -> list[str]:
    """The scheduled refresh of ``day``: rebuild the releases with a delivery on it, and log it.

    Returns the releases that were built. Running a day again replaces its log entries along with its output.
    """
    known = inputs.delivered_through(day)
    new = known.release_files.groupBy("release_label").agg(F.count(F.when(delivery_day(known.release_files) == F.lit(day), 1)).alias("n"))
    new_files = {r.release_label: r.n for r in new.collect()}
    built = refresh(spark, known, dest, releases=sorted(r for r, n in new_files.items() if n)).built
    fact_rows = {r[0]: r[1] for r in catalog.read_fact_table(spark, dest).groupBy(RELEASE).count().collect()}
    history = []
    for label, n in sorted(new_files.items()):
        table = dest.table(dest.release_table_name(label))
        raw_rows = spark.table(table).count() if catalog.table_exists(spark, table) else 0
        action = "kept" if n == 0 else "built" if label in built else "skipped"
        history.append((day, label, n, action, raw_rows, fact_rows.get(label, 0)))
    spark.createDataFrame(history, HISTORY_SCHEMA).coalesce(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_date").parquet(dest.history_path)
    return built


def replay_deliveries(spark: SparkSession, inputs: Inputs, dest: Destination) -> DataFrame:
    """One refresh of ``dest`` for each delivery day, oldest first; returns the stored log."""
    for day in delivery_days(inputs.release_files):
        refresh_day(spark, inputs, dest, day)
    return refresh_history(spark, dest)


def refresh_history(spark: SparkSession, dest: Destination) -> DataFrame:
    """What each day's refresh of ``dest`` built, kept or skipped."""
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(dest.history_path)
    return stored.select("run_date", "release_label", "new_files", "action", "raw_rows", "fact_rows")


def restarted_refresh(spark: SparkSession, inputs: Inputs, dest: Destination, stopped_after: str) -> DataFrame:
    """A refresh stopped after ``stopped_after`` and started again on the same inputs."""
    refresh(spark, inputs, dest, stop_after=stopped_after)
    return full_refresh(spark, inputs, dest)
