"""Header resolution: which physical column of each extract feeds each wanted field.

Headers drift between releases: names change case, carry stray spaces, appear under several
year suffixes or twice. Resolution is a small relational job over the header rows (one row per
header name), so it runs in Spark like the rest and never needs the extract lines.

Rules:

* names compare after trimming spaces and lower-casing;
* of exactly identical spellings only the first position counts; when several remaining
  names match a field, the last position wins;
* the key and geography fields match their own name;
* a measure matches ``<base_name>_<suffix>``, trying the release's suffixes in priority order:
  the first suffix with a match wins even when a later one is newer. Names match whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.schema import CATEGORIES, GEOGRAPHY, GEOGRAPHY_CATEGORY, KEY
from driftpanel.sources.manifest import header_names
from driftpanel.sql import over_layers

log = logging.getLogger("driftpanel")

RESOLUTION_COLUMNS = (
    "file_id",
    "release_label",
    "category",
    "field",
    "canonical_name",
    "header_position",
    "header",
    "suffix",
)

_FILE_COLUMNS = ("file_id", "release_label", "category", "year_suffixes")


def measures_by_category(measure_map: DataFrame) -> DataFrame:
    return measure_map.select(
        F.lower("category").alias("category"), F.col("base_name"), F.col("canonical_name")
    )


def wanted_fields(files: DataFrame, measure_map: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per file and wanted field: key, geography (professions only) and measures."""
    cols = (*_FILE_COLUMNS, *extra)
    base = files.select(*cols)
    key = base.select(*cols, F.lit(KEY).alias("field"), F.lit(KEY).alias("canonical_name"), F.lit("key").alias("kind"))
    geography = base.where(F.col("category") == GEOGRAPHY_CATEGORY).select(
        *cols, F.explode(F.array(*[F.lit(g) for g in GEOGRAPHY])).alias("field")
    )
    geography = geography.select(*cols, "field", F.col("field").alias("canonical_name"), F.lit("geography").alias("kind"))
    # The measure map is the fixed list of kept measures, so it is safe to broadcast.
    measures = base.join(F.broadcast(measures_by_category(measure_map)), "category").select(
        *cols, F.col("base_name").alias("field"), "canonical_name", F.lit("measure").alias("kind")
    )
    return key.unionByName(geography).unionByName(measures)


def header_columns(files: DataFrame) -> DataFrame:
    """One row per header name: 1-based position, text as written, and the compared form.

    Exactly repeated spellings keep only their first position.
    """
    exploded = files.select("file_id", F.posexplode(header_names(F.col("header_line"))).alias("pos0", "header"))
    first = exploded.groupBy("file_id", "header").agg((F.min("pos0") + 1).cast("int").alias("header_position"))
    return first.withColumn("name", F.lower(F.trim("header")))


def counted_names(header: F.Column) -> F.Column:
    """Header entries ``(pos, header, name)`` that count: the first of each exact spelling."""
    names = header_names(header)
    indexed = F.transform(
        names, lambda n, i: F.struct((i + 1).alias("pos"), n.alias("header"), F.lower(F.trim(n)).alias("name"))
    )
    return F.filter(indexed, lambda e: F.array_position(names, e["header"]) == e["pos"])


def _last_position(entries: F.Column, name: F.Column) -> F.Column:
    """Greatest position among counting entries whose compared name equals ``name``."""
    return F.array_max(F.transform(F.filter(entries, lambda e: e["name"] == name), lambda e: e["pos"]))


def resolve_headers(files: DataFrame, measure_map: DataFrame) -> DataFrame:
    """Resolution rows for the given files (``file_id, release_label, category, year_suffixes,
    header_line``): the listed columns, NULL position, header and suffix when nothing matches.

    Each file's header is matched as an array inside its own row, so resolution is a single
    projection over one row per file and wanted field, with no shuffle.
    """
    with_entries = files.withColumn("_entries", counted_names(F.col("header_line")))
    wanted = wanted_fields(with_entries, measure_map, extra=("_entries", "header_line"))
    entries = F.col("_entries")
    plain = _last_position(entries, F.col("field"))
    per_suffix = F.transform("year_suffixes", lambda s: _last_position(entries, F.concat(F.col("field"), F.lit("_"), s)))
    first_hit = F.array_position(F.transform(per_suffix, lambda p: p.isNotNull()), True)
    measure_position = F.when(first_hit > 0, F.element_at(per_suffix, first_hit.cast("int")))
    is_measure = F.col("kind") == "measure"
    position = F.when(is_measure, measure_position).otherwise(plain).cast("int")
    suffix = F.when(is_measure & (first_hit > 0), F.element_at("year_suffixes", first_hit.cast("int")))
    resolved = wanted.withColumn("header_position", position).withColumn("suffix", suffix)
    return resolved.select(
        "file_id",
        "release_label",
        "category",
        "field",
        "canonical_name",
        "header_position",
        F.element_at(header_names(F.col("header_line")), F.col("header_position")).alias("header"),
        "suffix",
        "kind",
        "year_suffixes",
    )


def suffix_resolution(usable: DataFrame, measure_map: DataFrame) -> DataFrame:
    return resolve_headers(usable, measure_map).select(*RESOLUTION_COLUMNS)


def warn_unresolved(resolution: DataFrame) -> list[tuple[str, str]]:
    """Warn once per unresolved measure and release; returns the (release, measure) pairs."""
    missing = (
        resolution.where((F.col("kind") == "measure") & F.col("header_position").isNull())
        .select("release_label", "canonical_name")
        .distinct()
        .collect()
    )
    pairs = sorted((r.release_label, r.canonical_name) for r in missing)
    for release, measure in pairs:
        log.warning("release %s: no column found for measure %s; it will be NULL", release, measure)
    return pairs


def file_layouts(resolution: DataFrame) -> DataFrame:
    """One row per file: where each resolved field sits in its lines.

    ``positions`` maps canonical name to 1-based position; ``fields`` lists the resolved
    ``(field, canonical_name, header_position)`` entries. The table has one row per usable file,
    so it is broadcast to the line scan.
    """
    found = resolution.where(F.col("header_position").isNotNull())
    return found.groupBy("file_id", "release_label", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("canonical_name", "header_position"))).alias("positions"),
        F.collect_list(F.struct("field", "canonical_name", "header_position", "kind")).alias("fields"),
    )


def header_drift(usable: DataFrame, release_files_manifest: DataFrame, measure_map: DataFrame) -> DataFrame:
    """Per usable release and measure: chosen suffix, its priority rank, status and candidates.

    ``release_files_manifest`` is the manifest (all categories); ``usable`` its usable files.
    """
    measures = measures_by_category(measure_map)
    # Every usable release lists all measures, including categories with no manifest row.
    releases = release_files_manifest.where("release_usable").select("release_label", "year_suffixes").dropDuplicates(["release_label"])
    slots = releases.select("release_label", "year_suffixes", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    files = release_files_manifest.select("release_label", "category", "status", "file_id")
    rows = slots.join(files, ["release_label", "category"], "left").join(F.broadcast(measures), "category")
    resolution = resolve_headers(usable, measure_map).where(F.col("kind") == "measure").select(
        "file_id", F.col("field").alias("base_name"), F.col("suffix").alias("chosen_suffix")
    )
    headers = header_columns(usable).select(
        "file_id",
        F.regexp_extract("name", r"^(.*)_([0-9]{2})$", 1).alias("base_name"),
        F.regexp_extract("name", r"^(.*)_([0-9]{2})$", 2).alias("candidate"),
    ).where(F.col("candidate") != "")
    candidates = headers.groupBy("file_id", "base_name").agg(F.array_sort(F.collect_set("candidate")).alias("candidates"))
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    out = rows.join(resolution, ["file_id", "base_name"], "left").join(candidates, ["file_id", "base_name"], "left")
    rank = (F.array_position("year_suffixes", F.col("chosen_suffix"))).cast("int")
    status = (
        F.when(~ok, "no_file")
        .when(F.col("chosen_suffix").isNull(), "unresolved")
        .when(rank == 1, "top")
        .otherwise("fallback")
    )
    return out.select(
        "release_label",
        "category",
        "canonical_name",
        F.when(ok, F.col("chosen_suffix")).alias("chosen_suffix"),
        F.when(ok & F.col("chosen_suffix").isNotNull(), rank).alias("priority_rank"),
        status.alias("status"),
        F.when(ok, F.coalesce("candidates", F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>")).alias("candidates"),
    )


SUFFIX_RESOLUTION_SQL = over_layers(
    "SELECT file_id, release_label, category, field, canonical_name, header_position, header, suffix FROM resolution"
)
