"""Comparing a re-delivered extract with the delivery it replaces, cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.schema import KEY
from driftpanel.functions.text import normalize_key, parse_decimal
from driftpanel.operators.extracts import Extracts, cell, materialize, measure_categories
from driftpanel.sources.header import file_layouts, resolve_headers
from driftpanel.sources.manifest import file_status
from driftpanel.sources.tables import Inputs

DIFF_COLUMNS = ("release_label", "category", KEY, "canonical_name", "change_kind", "old_value", "new_value")


def redelivered_pairs(inputs: Inputs) -> DataFrame:
    """For each release and category with two or more deliveries usable on their own: the
    latest (``new``) and the one before it (``old``), one row per file."""
    files = inputs.release_files.withColumn("category", F.lower("category"))
    usable = file_status(files, inputs.extract_lines).where(F.col("status") == "ok")
    pair = Window.partitionBy("release_label", "category")
    newest_first = pair.orderBy(F.col("delivered_at").desc(), F.col("file_id").desc())
    ranked = usable.withColumn("_order", F.row_number().over(newest_first)).withColumn("_usable", F.count(F.lit(1)).over(pair))
    chosen = ranked.where((F.col("_usable") >= 2) & (F.col("_order") <= 2))
    return chosen.withColumn("role", F.when(F.col("_order") == 1, "new").otherwise("old")).drop("_order", "_usable")


def correction_diff(inputs: Inputs) -> DataFrame:
    # One row per file, or per wanted field of a file: computed once and held as small tables.
    files = materialize(redelivered_pairs(inputs))
    resolution = materialize(resolve_headers(files, inputs.measure_map))
    layouts = materialize(file_layouts(resolution).join(F.broadcast(files.select("file_id", "role")), "file_id"))
    extracts = Extracts(inputs, files, files, resolution, layouts)
    lines = extracts.parsed_lines().withColumn(KEY, normalize_key(cell(KEY)))

    measures = measure_categories(inputs.measure_map)
    entries = F.lit(None)
    for category, names in measures.items():
        values = F.array(*[F.struct(F.lit(m).alias("canonical_name"), parse_decimal(cell(m)).alias("value")) for m in names])
        entries = F.when(F.col("category") == category, values).otherwise(entries)

    keyed = lines.where(F.col(KEY).isNotNull())
    per_key = keyed.groupBy("release_label", "category", KEY).agg(
        F.count(F.when(F.col("role") == "old", F.lit(1))).alias("_old"),
        F.count(F.when(F.col("role") == "new", F.lit(1))).alias("_new"),
    )
    single = per_key.where((F.col("_old") <= 1) & (F.col("_new") <= 1)).select("release_label", "category", KEY)
    cells = keyed.join(single, ["release_label", "category", KEY], "left_semi").select(
        "release_label", "category", KEY, "role", F.explode(entries).alias("e")
    )
    side = ["release_label", "category", KEY, "canonical_name"]
    old = cells.where(F.col("role") == "old").select(*side[:3], F.col("e.canonical_name").alias("canonical_name"), F.col("e.value").alias("old_value"), F.lit(True).alias("_in_old"))
    new = cells.where(F.col("role") == "new").select(*side[:3], F.col("e.canonical_name").alias("canonical_name"), F.col("e.value").alias("new_value"), F.lit(True).alias("_in_new"))
    both = old.join(new, side, "full")
    kind = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    )
    return both.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull()).select(*DIFF_COLUMNS)
