"""The individual steps of a release build, each runnable on its own over the input tables.

Every step of the pipeline (scanning, projecting, renaming, joining, casting, totalling)
is a function of the session and the input folder returning its own output, so each can be
inspected in isolation. They share code with the end-to-end jobs in ``driftpanel.queries``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftpanel.schema import GEOGRAPHY, GEOGRAPHY_CATEGORY, KEY, PRIMARY_CARE, RAW_COLUMNS, RELEASE, TOTAL
from driftpanel.functions.rates import null_safe_total
from driftpanel.functions.text import clean_label, pad_code, strip_space
from driftpanel.operators import joins
from driftpanel.operators.extracts import Extracts, cell
from driftpanel.operators.panel import staging_panel
from driftpanel.plans import catalog, refresh
from driftpanel.plans.catalog import Destination
from driftpanel.queries import Layers
from driftpanel.sources.tables import read_inputs


def _extracts(spark: SparkSession, folder: str) -> Extracts:
    return Extracts.of(read_inputs(spark, folder))


def tolerant_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The extracts that survive the scan: usable files of usable releases (others are logged)."""
    extracts = _extracts(spark, folder)
    extracts.warn()
    return extracts.usable.where("release_usable").select("release_label", "category", "file_id", "header_width", "line_count")


def suffix_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The column chosen for each measure of each usable file, with its suffix."""
    res = _extracts(spark, folder).resolution
    return res.where((F.col("kind") == "measure") & F.col("header_position").isNotNull()).select(
        "file_id", "release_label", "category", "header", "suffix", "canonical_name"
    )


def passthrough_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Key and unsuffixed geography cells of each usable line, as text; absent columns are NULL."""
    lines = _extracts(spark, folder).parsed_lines()
    geo = [F.when(F.col("category") == GEOGRAPHY_CATEGORY, cell(g)).alias(g) for g in GEOGRAPHY]
    return lines.select("file_id", "line_id", "release_label", "category", cell(KEY).alias(KEY), *geo)


def canonical_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable line with its key, geography and measures under their canonical names."""
    return _extracts(spark, folder).narrow_lines()


def split_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The professions lines split in two: rows of geography labels and rows of measures, by ``half``."""
    extracts = _extracts(spark, folder)
    geography, measures = joins.split_attributes(extracts.narrow_lines(), extracts.measures().get(GEOGRAPHY_CATEGORY, []))
    return geography.withColumn("half", F.lit("geography")).unionByName(measures.withColumn("half", F.lit("measures")), allowMissingColumns=True)


def attach_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw release rows paired without geography, to which it is joined afterwards.

    A county code on several professions lines takes the geography of each, so it multiplies twice.
    """
    layers = Layers.of(read_inputs(spark, folder))
    geography, _ = joins.split_attributes(layers.extracts.narrow_lines(), [])
    bare = layers.paired.drop(*GEOGRAPHY)
    return joins.raw_release_rows(joins.attach_attributes(bare, geography.drop("line_id"), joins.PAIR_KEYS))


def release_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw release rows (joined, geography attached, release tagged, columns in order), unwritten."""
    return Layers.of(read_inputs(spark, folder)).raw.select(*RAW_COLUMNS)


def stack_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The panel stacked from the stored table of each release, matched by column name."""
    return staging_panel(catalog_scan(spark, folder))


def staging_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The typed 20-column panel, computed without writing anything."""
    return Layers.of(read_inputs(spark, folder)).panel


def fact_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The 24-column fact, computed without writing anything."""
    return Layers.of(read_inputs(spark, folder)).fact


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Release tables read back from the catalog by name, stacked by column name."""
    dest = Destination.fresh(spark, "catalog")
    refresh.refresh(spark, read_inputs(spark, folder), dest, stop_after="tables")
    tables = [spark.table(dest.table(name)) for name in catalog.release_tables(spark, dest)]
    if not tables:
        return release_rows(spark, folder).where(F.lit(False))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select(*RAW_COLUMNS)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of each loaded release table."""
    dest = Destination.fresh(spark, "audit")
    result = refresh.refresh(spark, read_inputs(spark, folder), dest, stop_after="tables")
    return catalog.table_sizes(spark, dest, result.loaded)


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Geography cells of professions lines before and after stripping white space."""
    lines = _extracts(spark, folder).parsed_lines().where(F.col("category") == GEOGRAPHY_CATEGORY)
    pairs = F.array(*[F.struct(F.lit(g).alias("field"), cell(g).alias("raw")) for g in GEOGRAPHY])
    out = lines.select("file_id", "line_id", F.explode(pairs).alias("p")).where(F.col("p.raw").isNotNull())
    return out.select("file_id", "line_id", "p.field", "p.raw", strip_space(F.col("p.raw")).alias("stripped"), clean_label(F.col("p.raw")).alias("label"))


def pad_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Panel keys with the zero-padded code used to find their county row."""
    panel = Layers.of(read_inputs(spark, folder)).panel
    return panel.select(KEY, RELEASE, pad_code(F.col(KEY)).alias("padded_code"))


def null_safe_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The four primary-care counts of each panel row and their total, NULL counted as 0."""
    panel = Layers.of(read_inputs(spark, folder)).panel
    return panel.select(KEY, RELEASE, *PRIMARY_CARE, null_safe_total(PRIMARY_CARE).alias(TOTAL))
