"""A refresh that lets a rebuilt release into the fact only if it passes quality checks.

Every delivery makes a candidate of its release. It is held against what the fact has: enough of its
rows must allow a provider rate, and it must not have lost too many counties. A rejected candidate
is set aside with the checks it failed, and the release's rows in the fact stay.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from driftpanel.operators.panel import access_fact, staging_panel
from driftpanel.plans import catalog, refresh
from driftpanel.plans.catalog import Destination
from driftpanel.schema import KEY, PRIMARY_CARE, RELEASE
from driftpanel.session import stage
from driftpanel.sources.tables import Inputs

log = logging.getLogger("driftpanel")

LEAST_COMPUTABLE, LEAST_KEPT = 0.5, 0.9
DECISIONS = "file_id bigint, release_label string, computable_share double, kept_share double, accepted boolean, fact_rows bigint"


def computable_share(candidate: DataFrame) -> float:
    """Share of rows whose provider rate rests on known numbers alone."""
    known = F.col("population") > 0
    for count in PRIMARY_CARE:
        known &= F.col(count).isNotNull()
    return candidate.agg(F.avg(F.coalesce(known, F.lit(False)).cast("double"))).first()[0]


def kept_share(candidate: DataFrame, baseline: DataFrame) -> float | None:
    """Share of the baseline's county codes that the candidate has too; NULL without any."""
    old, new = (rows.where(F.col(KEY).isNotNull()).select(KEY).distinct() for rows in (baseline, candidate))
    return old.join(new.withColumn("kept", F.lit(1.0)), KEY, "left").agg(F.avg(F.coalesce("kept", F.lit(0.0)))).first()[0]


def gated_refresh(
    spark: SparkSession, inputs: Inputs, dest: Destination, least_computable: float = LEAST_COMPUTABLE, least_kept: float = LEAST_KEPT
) -> DataFrame:
    """Apply every delivery of ``inputs`` on its own, in order, and return what became of each.

    The fact of ``dest`` takes accepted candidates alone. Rejected ones go to ``rejected/file_id=…``
    beside it. The manifest has one row per delivered file, so it is gone through on the driver.
    """
    files = inputs.release_files
    catalog.ensure_database(spark, dest)
    catalog.attach_tables(spark, dest)
    decisions = []
    for file in files.select("file_id", "release_label", "delivered_at").orderBy("delivered_at", "file_id").collect():
        so_far = (F.col("delivered_at") < F.lit(file.delivered_at)) | ((F.col("delivered_at") == F.lit(file.delivered_at)) & (F.col("file_id") <= file.file_id))
        known = Inputs(files.where(so_far), inputs.extract_lines, inputs.measure_map, inputs.area_codes)
        decisions.append(_decide(spark, known, dest, file, least_computable, least_kept))
    return spark.createDataFrame(decisions, DECISIONS)


def _decide(spark: SparkSession, inputs: Inputs, dest: Destination, file: Row, least_computable: float, least_kept: float) -> tuple:
    label = file.release_label
    fact = catalog.read_fact_table(spark, dest)
    held = {r[0]: r[1] for r in fact.groupBy(RELEASE).count().collect()}
    _, built, rows = refresh.build_releases(inputs, [label])
    if not built:
        return file.file_id, label, None, None, False, held.get(label, 0)
    candidate = stage(access_fact(staging_panel(rows), inputs.area_codes), "candidate")
    before = max((r for r in held if r <= label), default=None)
    computable = computable_share(candidate)
    kept = kept_share(candidate, fact.where(F.col(RELEASE) == F.lit(before))) if before else None
    failed = ["computable_share"] * (computable < least_computable) + ["kept_share"] * (kept is not None and kept < least_kept)
    if failed:
        log.warning("release %s stays as it was: the build with file %s fails %s", label, file.file_id, ", ".join(failed))
        aside = candidate.withColumn("failed_checks", F.array(*map(F.lit, failed)))
        aside.write.mode("overwrite").parquet(f"{dest.root}/rejected/file_id={file.file_id}")
        return file.file_id, label, computable, kept, False, held.get(label, 0)
    catalog.store_fact_rows(spark, dest, candidate)
    return file.file_id, label, computable, kept, True, candidate.count()
