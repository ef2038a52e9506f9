"""Delivery manifest: which extract counts for each release and category, and whether it is usable.

The manifest has one row per delivered file, so it stays small whatever the size of the
extracts; everything here is planned over it. Only the line count per file touches
``extract_lines``, and it reads just the ``file_id`` column with a map-side partial count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.schema import KEY
from driftpanel.sql import over_layers

log = logging.getLogger("driftpanel")

MANIFEST_COLUMNS = (
    "release_label",
    "category",
    "file_id",
    "status",
    "header_width",
    "line_count",
    "year_suffixes",
    "release_usable",
)


def header_names(header: F.Column) -> F.Column:
    """The comma-separated names of a header row, as written."""
    return F.split(header, ",", -1)


def latest_deliveries(release_files: DataFrame) -> DataFrame:
    """The counting delivery of each release and category: the one delivered last."""
    files = release_files.withColumn("category", F.lower("category"))
    newest_first = Window.partitionBy("release_label", "category").orderBy(
        F.col("delivered_at").desc(), F.col("file_id").desc()
    )
    return files.withColumn("_order", F.row_number().over(newest_first)).where("_order = 1").drop("_order")


def line_counts(extract_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines per file for the given files; the file list is one row per delivery."""
    wanted = F.broadcast(files.select("file_id"))
    return extract_lines.select("file_id").join(wanted, "file_id", "left_semi").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count")
    )


def file_status(files: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Usability of each given delivery taken on its own: missing, no_key, empty or ok."""
    names = header_names(F.col("header_line"))
    has_key = F.exists(names, lambda n: F.lower(F.trim(n)) == KEY)
    counted = files.join(line_counts(extract_lines, files), "file_id", "left").withColumn(
        "line_count", F.coalesce("line_count", F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("header_line").isNull(), "missing")
        .when(~has_key, "no_key")
        .when(F.col("line_count") == 0, "empty")
        .otherwise("ok")
    )
    width = F.when(F.col("header_line").isNotNull(), F.size(names)).cast("int")
    return counted.withColumn("status", status).withColumn("header_width", width)


def manifest(release_files: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Manifest rows with the published columns, plus ``header_line`` and ``delivered_at``."""
    scanned = file_status(latest_deliveries(release_files), extract_lines)
    usable = F.max(F.col("status") == "ok").over(Window.partitionBy("release_label"))
    return scanned.withColumn("release_usable", usable).select(*MANIFEST_COLUMNS, "header_line", "delivered_at")


def manifest_scan(release_files: DataFrame, extract_lines: DataFrame) -> DataFrame:
    return manifest(release_files, extract_lines).select(*MANIFEST_COLUMNS)


def usable_files(manifest_df: DataFrame) -> DataFrame:
    return manifest_df.where(F.col("status") == "ok")


def usable_releases(manifest_df: DataFrame) -> list[str]:
    """Labels of usable releases in text order (the manifest is small, so this is a tiny collect)."""
    rows = manifest_df.where("release_usable").select("release_label").distinct().collect()
    return sorted(r.release_label for r in rows)


def warn_skipped(manifest_df: DataFrame) -> list[tuple[str, str, str]]:
    """Log a warning for each skipped file and release; returns what was skipped."""
    rows = manifest_df.where(F.col("status") != "ok").select("release_label", "category", "status", "release_usable")
    skipped = []
    for r in rows.collect():
        log.warning("skipping %s extract of release %s: %s", r.category, r.release_label, r.status)
        skipped.append((r.release_label, r.category, r.status))
    dead = manifest_df.where(~F.col("release_usable")).select("release_label").distinct().collect()
    for r in dead:
        log.warning("skipping release %s: no usable extract", r.release_label)
        skipped.append((r.release_label, None, "release"))
    return skipped


MANIFEST_SCAN_SQL = over_layers(
    "SELECT release_label, category, file_id, status, header_width, line_count, year_suffixes, release_usable FROM manifest_usable"
)
