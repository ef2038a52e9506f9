"""Data-quality reports over the extracts, the gazetteer and the built layers.

Reports that look at repeated keys aggregate first (per file and key, or per key and
spelling) so that a key repeated on many lines is one partial-aggregate row per task, and
only lines of keys that really repeat are compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.schema import CATEGORIES, KEY, RELEASE, STAGING_MEASURES
from driftpanel.functions.text import normalize_key, pad_code, parse_decimal, quote_count, strip_space, unquote
from driftpanel.operators.extracts import Extracts, cell
from driftpanel.sources.manifest import header_names
from driftpanel.sql import over_layers


def _file_labels(extracts: Extracts) -> DataFrame:
    # One row per usable file.
    return F.broadcast(extracts.usable.select("file_id", "release_label", "category"))


def duplicate_key_report(extracts: Extracts) -> DataFrame:
    keys = extracts.keys().where(F.col(KEY).isNotNull())
    counts = keys.groupBy("file_id", KEY).agg(F.count(F.lit(1)).alias("line_count")).where("line_count >= 2")
    repeated = keys.join(counts.select("file_id", KEY), ["file_id", KEY], "left_semi")
    detail = repeated.groupBy("file_id", KEY).agg(
        F.count_distinct("line").alias("distinct_lines"),
        F.array_sort(F.collect_set("raw_key")).alias("raw_keys"),
    )
    out = counts.join(detail, ["file_id", KEY]).join(_file_labels(extracts), "file_id")
    return out.select(
        "file_id", "release_label", "category", KEY, "line_count", "distinct_lines", "raw_keys",
        (F.col("distinct_lines") == 1).alias("exact_copy"),
    )


def key_spelling_variants(extracts: Extracts) -> DataFrame:
    keys = extracts.keys().where(F.col(KEY).isNotNull())
    spelled = keys.groupBy(KEY, "raw_key", "file_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_key = spelled.groupBy(KEY).agg(
        F.array_sort(F.collect_set("raw_key")).alias("spellings"),
        F.count_distinct("file_id").alias("files"),
        F.sum("_lines").alias("lines"),
    )
    return per_key.where(F.size("spellings") >= 2).select(KEY, "spellings", "files", F.col("lines").cast("bigint"))


def malformed_lines(extracts: Extracts) -> DataFrame:
    """Lines that cannot be read safely, with the first failing check as the reason."""
    parsed = extracts.parsed_lines().join(
        F.broadcast(extracts.usable.select("file_id", "header_width")), "file_id"
    )
    fields = F.size("cells")
    reason = (
        F.when(quote_count(F.col("line")) % 2 == 1, "open_quote")
        .when(fields != F.col("header_width"), "field_count")
        .when(normalize_key(cell(KEY)).isNull(), "null_key")
    )
    flagged = parsed.select("file_id", "line_id", reason.alias("reason"), fields.cast("int").alias("field_count"), "header_width")
    return flagged.where(F.col("reason").isNotNull())


def extract_column_profile(extracts: Extracts) -> DataFrame:
    """What every column of every usable extract holds, kept or not.

    Cells are first counted by text (map-side combined), so each distinct text is parsed once. A
    line too short for a column has a blank cell there.
    """
    names = header_names(F.col("header_line"))
    columns = extracts.usable.select("file_id", F.col("line_count").alias("lines"), F.posexplode(names).alias("place", "header"))
    columns = columns.select("file_id", (F.col("place") + 1).alias("header_position"), "header", "lines")
    cells = extracts.parsed_lines().select("file_id", F.posexplode("cells").alias("place", "cell"))
    text = strip_space(unquote(F.col("cell")))
    texts = cells.select("file_id", (F.col("place") + 1).alias("header_position"), text.alias("text")).where("text != ''")
    texts = texts.groupBy("file_id", "header_position", "text").agg(F.count(F.lit(1)).alias("n")).withColumn("value", parse_decimal(F.col("text")))
    found = texts.groupBy("file_id", "header_position").agg(
        F.sum("n").alias("filled"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("numeric"),
        F.count(F.lit(1)).alias("distinct"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    kept = extracts.resolution.where(F.col("header_position").isNotNull()).groupBy("file_id", "header_position").agg(F.min("canonical_name").alias("kept_as"))
    filled, numeric = F.coalesce("filled", F.lit(0)), F.coalesce("numeric", F.lit(0))
    place = ["file_id", "header_position"]
    return columns.join(found, place, "left").join(kept, place, "left").select(
        *place, "header", "lines", (F.col("lines") - filled).alias("blank_cells"), numeric.alias("numeric_cells"), (filled - numeric).alias("text_cells"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct_values"), "min_value", "max_value", "kept_as",
    )


def ingest_audit(extracts: Extracts, release_rows: DataFrame) -> DataFrame:
    """What was read of each usable file; ``release_rows`` has the built rows of each release."""
    measures = extracts.resolution.where(F.col("kind") == "measure")
    matched = measures.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_wanted"),
        F.count("header_position").cast("int").alias("measures_matched"),
        F.count(F.when(F.col("suffix") == F.element_at("year_suffixes", 1), F.lit(1))).cast("int").alias("top_suffix_measures"),
    )
    per_key = extracts.narrow_lines().groupBy("file_id", KEY).agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.groupBy("file_id").agg(
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(F.col(KEY).isNotNull() & (F.col("_n") > 1), F.lit(1))).cast("bigint").alias("duplicate_keys"),
    )
    files = extracts.usable.select("release_label", "category", "file_id", "header_width", F.col("line_count").alias("line_rows"))
    out = (
        files.join(matched, "file_id", "left")
        .join(keys, "file_id", "left")
        .join(release_rows, "release_label", "left")
    )
    return out.select(
        "release_label",
        "category",
        "file_id",
        "header_width",
        F.coalesce("measures_matched", F.lit(0)).cast("int").alias("measures_matched"),
        (F.coalesce("_wanted", F.lit(0)) - F.coalesce("measures_matched", F.lit(0))).cast("int").alias("measures_missing"),
        F.coalesce("top_suffix_measures", F.lit(0)).cast("int").alias("top_suffix_measures"),
        "line_rows",
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.coalesce("release_rows", F.lit(0)).cast("bigint").alias("release_rows"),
    )


def category_coverage(per_key: DataFrame) -> DataFrame:
    """Counties of each release by the categories that have lines for them, from ``lines_per_key``."""
    keyed = per_key.where(F.col(KEY).isNotNull()).select("release_label", *[(F.col(f"n_{c}") > 0).alias(f"in_{c}") for c in CATEGORIES])
    return keyed.groupBy("release_label", *[f"in_{c}" for c in CATEGORIES]).agg(F.count(F.lit(1)).alias("counties"))


def lookup_duplicates(lookup: DataFrame) -> DataFrame:
    grouped = lookup.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("county_rows"),
        F.count_distinct("county_name").alias("distinct_names"),
        F.array_sort(F.collect_set("county_name")).alias("names"),
    )
    return grouped.where(F.col("county_rows") >= 2)


def lookup_orphans(lookup: DataFrame, panel: DataFrame, usable: Sequence[str]) -> DataFrame:
    codes = lookup.groupBy(KEY).agg(F.array_sort(F.collect_set("county_name")).alias("county_names"))
    present = panel.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("_key")).agg(
        F.collect_set(RELEASE).alias("_present")
    )
    releases = F.array(*[F.lit(r) for r in sorted(usable)]) if usable else F.array().cast("array<string>")
    joined = codes.join(present, codes[KEY] == present["_key"], "left")
    missing = F.array_except(releases, F.coalesce(F.col("_present"), F.array().cast("array<string>")))
    return joined.select(F.explode(missing).alias(RELEASE), KEY, "county_names")


def measure_completeness(panel: DataFrame, resolution: DataFrame) -> DataFrame:
    counts = panel.groupBy(RELEASE).agg(
        F.count(F.lit(1)).alias("panel_rows"), *[F.count(m).alias(m) for m in STAGING_MEASURES]
    )
    long = counts.unpivot([RELEASE, "panel_rows"], list(STAGING_MEASURES), "canonical_name", "filled")
    resolved = resolution.where(F.col("kind") == "measure").groupBy(
        F.col("release_label").alias(RELEASE), "canonical_name"
    ).agg(F.max(F.col("header_position").isNotNull()).alias("resolved"))
    out = long.join(resolved, [RELEASE, "canonical_name"], "left")
    share = F.when(F.col("panel_rows") > 0, (F.col("panel_rows") - F.col("filled")).cast("double") / F.col("panel_rows"))
    return out.select(
        RELEASE, "canonical_name", "panel_rows", F.col("filled").cast("bigint"), share.alias("null_share"),
        F.coalesce("resolved", F.lit(False)).alias("resolved"),
    )


def state_code_check(raw_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    rows = raw_rows.where(F.col(KEY).isNotNull() & (F.length(KEY) >= 2))
    extract_states = rows.groupBy(RELEASE, KEY).agg(F.array_sort(F.collect_set("fips_st")).alias("extract_state"))
    lookup_states = lookup.groupBy(F.col(KEY).alias("_code")).agg(
        F.array_sort(F.collect_set("state_fips_code")).alias("lookup_state")
    )
    joined = extract_states.join(lookup_states, pad_code(extract_states[KEY]) == lookup_states["_code"], "left")
    key_state = F.substring(KEY, 1, 2)
    lookup_state = F.coalesce(F.col("lookup_state"), F.array().cast("array<string>"))
    differs = F.exists(lookup_state, lambda s: s != key_state) | F.exists("extract_state", lambda s: s != key_state)
    return joined.where(differs).select(RELEASE, KEY, key_state.alias("key_state"), lookup_state.alias("lookup_state"), "extract_state")


def row_reconciliation(extracts: Extracts, raw_rows: DataFrame, panel: DataFrame, fact: DataFrame) -> DataFrame:
    lines = extracts.manifest.where("release_usable").groupBy("release_label").agg(
        *[
            F.max(F.when((F.col("category") == c) & (F.col("status") == "ok"), F.col("line_count"))).alias(f"{c}_lines")
            for c in CATEGORIES
        ]
    )
    raw = raw_rows.groupBy(F.col(RELEASE).alias("release_label")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(F.col(KEY).isNull(), F.lit(1))).alias("null_key_rows")
    )
    staged = panel.groupBy(F.col(RELEASE).alias("release_label")).agg(F.count(F.lit(1)).alias("panel_rows"))
    facts = fact.groupBy(F.col(RELEASE).alias("release_label")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count(F.when(F.col("county_name").isNull(), F.lit(1))).alias("unmatched_rows")
    )
    out = lines.join(raw, "release_label", "left").join(staged, "release_label", "left").join(facts, "release_label", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "release_label",
        *[F.col(f"{c}_lines").cast("bigint").alias(f"{c}_lines") for c in CATEGORIES],
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("panel_rows", zero).alias("panel_rows"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        F.coalesce("null_key_rows", zero).alias("null_key_rows"),
        F.coalesce("unmatched_rows", zero).alias("unmatched_rows"),
        (F.coalesce("fact_rows", zero) - F.coalesce("panel_rows", zero)).alias("extra_lookup_rows"),
    )


def panel_unpivot(panel: DataFrame) -> DataFrame:
    long = panel.unpivot([KEY, RELEASE], list(STAGING_MEASURES), "canonical_name", "value")
    return long.where(F.col("value").isNotNull())


LOOKUP_DUPLICATES_SQL = (
    "SELECT county_fips_code AS fips_st_cnty, count(*) AS county_rows, count(DISTINCT area_name) AS distinct_names, "
    "coalesce(list_sort(list(DISTINCT area_name) FILTER (WHERE area_name IS NOT NULL)), []) AS names "
    "FROM area_codes WHERE summary_level = '050' GROUP BY county_fips_code HAVING count(*) >= 2"
)
PANEL_UNPIVOT_SQL = over_layers(
    "SELECT * FROM (UNPIVOT (SELECT fips_st_cnty, release_year, " + ", ".join(STAGING_MEASURES) + " FROM raw_release) "
    "ON " + ", ".join(STAGING_MEASURES) + " INTO NAME canonical_name VALUE value) WHERE value IS NOT NULL"
)
