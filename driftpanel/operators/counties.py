"""County-level helpers on top of the fact: one name per county, and measures without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.functions.rates import null_safe_total, per_capita_rate
from driftpanel.functions.text import clean_label, normalize_key
from driftpanel.operators.extracts import Extracts, cell
from driftpanel.operators.joins import county_lookup
from driftpanel.schema import KEY, PRIMARY_CARE, RATE, RELEASE, STAGING_MEASURES, TOTAL


def county_dimension(extracts: Extracts) -> DataFrame:
    """Exactly one name and state per county code of the gazetteer or the extracts.

    The gazetteer's first name by code point counts; ``other_names`` keeps the rest. A county
    that it doesn't name takes the name of the newest release that has one.
    """
    names = F.sort_array(F.collect_set(clean_label(F.col("county_name"))))
    listed = county_lookup(extracts.inputs.area_codes).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        names.alias("names"), F.min("state_fips_code").alias("state")
    )
    lines = extracts.parsed_lines().select(
        "release_label", normalize_key(cell(KEY)).alias(KEY), clean_label(cell("cnty_name")).alias("name")
    )
    delivered = (
        lines.where(F.col(KEY).isNotNull())
        .groupBy(KEY, "release_label")
        .agg(F.min("name").alias("name"))
        .groupBy(KEY)
        .agg(F.max_by("name", F.when(F.col("name").isNotNull(), F.col("release_label"))).alias("extract_name"))
    )
    first = F.try_element_at("names", F.lit(1))
    source = F.when(first.isNotNull(), "gazetteer").when(F.col("extract_name").isNotNull(), "extract")
    others = F.when(F.size("names") > 1, F.slice("names", F.lit(2), F.size("names") - 1))
    return listed.join(delivered, KEY, "full").select(
        KEY,
        F.coalesce(first, "extract_name").alias("county_name"),
        source.alias("name_source"),
        F.coalesce(others, F.array().cast("array<string>")).alias("other_names"),
        F.when(F.col("names").isNull(), F.substring(KEY, 1, 2)).otherwise(F.col("state")).alias("state_fips_code"),
    )


def gap_filled_access(fact: DataFrame) -> DataFrame:
    """The fact with missing measures taken from the county's latest earlier release.

    Only a release whose rows of the county agree on a value can fill later ones, and only
    with values of its own. The provider total is NULL while one of its counts is unknown.
    """
    rows = fact.where(F.col(KEY).isNotNull())
    agreed = rows.groupBy(KEY, RELEASE).agg(
        *[F.when(F.min(m) == F.max(m), F.min(m)).alias(m) for m in STAGING_MEASURES]
    )
    # One row per release of a county.
    before = Window.partitionBy(KEY).orderBy(RELEASE).rowsBetween(Window.unboundedPreceding, -1)
    earlier = agreed.select(KEY, RELEASE, *[F.last(m, ignorenulls=True).over(before).alias(f"earlier_{m}") for m in STAGING_MEASURES])
    gaps = [
        F.when(F.col(m).isNull() & F.col(f"earlier_{m}").isNotNull(), F.lit(m)) for m in sorted(STAGING_MEASURES)
    ]
    filled = rows.join(earlier, [KEY, RELEASE]).select(
        KEY, "county_name", "state_fips_code", RELEASE,
        *[F.coalesce(m, f"earlier_{m}").alias(m) for m in STAGING_MEASURES],
        F.array_compact(F.array(*gaps)).alias("filled_measures"),
    )
    known = F.forall(F.array(*PRIMARY_CARE), lambda count: count.isNotNull())
    return filled.withColumn(TOTAL, F.when(known, null_safe_total(PRIMARY_CARE))).withColumn(RATE, per_capita_rate(TOTAL, "population"))
