"""Publishing raw release output to a remote location (any Hadoop-compatible URI).

A release is published in two steps. Its rows are first written whole beside the copy in use, to
``raw/<label with '_'>/0`` or ``1``; then the location's record is pointed there. Readers that go
by ``read_published`` see the earlier copy until the new one is complete.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftpanel.operators.panel import stack_releases
from driftpanel.schema import RAW_COLUMNS, RELEASE, column_type, release_suffix
from driftpanel.plans import catalog
from driftpanel.plans.catalog import Destination
from driftpanel.plans.record import next_folder, read_record, record_copy

log = logging.getLogger("driftpanel")

RAW_SCHEMA = ", ".join(f"{c} {column_type(c)}" for c in RAW_COLUMNS)


def publish_copy(spark: SparkSession, rows: DataFrame, uri: str, label: str, **facts: Any) -> None:
    """Replace the published copy of release ``label`` by ``rows``; the record keeps ``facts`` of it."""
    name = f"raw/{release_suffix(label)}"
    folder = next_folder(read_record(spark, uri), name)
    rows.select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{uri}/{folder}")
    record_copy(spark, uri, name, folder, release_label=label, **facts)


def published_copies(spark: SparkSession, uri: str) -> dict[str, dict[str, Any]]:
    """What the record of ``uri`` says of each published release, by label."""
    return {entry["release_label"]: entry for entry in read_record(spark, uri).values()}


def read_published(spark: SparkSession, uri: str, releases: Sequence[str] | None = None) -> DataFrame:
    """Rows of the complete copies at ``uri``, of all published releases or of ``releases``."""
    copies = published_copies(spark, uri)
    wanted = sorted(copies if releases is None else set(releases) & set(copies))
    if not wanted:
        return spark.createDataFrame([], RAW_SCHEMA)
    return stack_releases([spark.read.schema(RAW_SCHEMA).parquet(f"{uri}/{copies[label]['folder']}") for label in wanted])


def publish_releases(spark: SparkSession, dest: Destination, releases: Sequence[str], uri: str | None) -> DataFrame:
    """Copy each release's raw partition to ``uri``, replacing any earlier copy, and return the
    rows read back from there. Without ``uri`` nothing is written: a warning is logged and no
    rows are returned. A failed write raises."""
    if not uri:
        log.warning("no publish location configured; raw releases were not published")
        return spark.createDataFrame([], RAW_SCHEMA)
    uri = uri.rstrip("/")
    for label in releases:
        publish_copy(spark, catalog.read_release_partitions(spark, dest, label), uri, label)
    return read_published(spark, uri, releases)


COPIES_SCHEMA = "release_label string, file_ids array<bigint>, updated boolean"


def copy_sizes(spark: SparkSession, uri: str) -> DataFrame:
    """Per published release its rows and summed population as read back, the files its copy was
    built from, and whether the copy replaced an earlier state of the location."""
    copies = spark.createDataFrame([(label, c.get("file_ids"), c.get("updated")) for label, c in published_copies(spark, uri).items()], COPIES_SCHEMA)
    sizes = read_published(spark, uri).groupBy(F.col(RELEASE).alias("release_label")).agg(
        F.count("*").alias("row_count"), F.try_sum("population").cast("decimal(38,9)").alias("population_total")
    )
    # One row per release on both sides.
    return copies.join(F.broadcast(sizes), "release_label", "left").select(
        "release_label", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "population_total", "file_ids", "updated"
    )
