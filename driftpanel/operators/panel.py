"""The typed county-by-release panel and the primary-care access fact built on it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.schema import (
    FACT_COLUMNS,
    KEY,
    PRIMARY_CARE,
    RATE,
    RELEASE,
    STAGING_COLUMNS,
    TOTAL,
    column_type,
)
from driftpanel.functions.rates import null_safe_total, per_capita_rate
from driftpanel.operators.joins import attach_counties, county_lookup
from driftpanel.sql import over_layers


def conform(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` by name with their published types; absent columns become typed NULLs."""
    present = set(frame.columns)
    return frame.select(
        *[
            (F.col(c).cast(column_type(c)) if c in present else F.lit(None).cast(column_type(c))).alias(c)
            for c in columns
        ]
    )


def stack_releases(tables: Iterable[DataFrame]) -> DataFrame:
    """Union of release tables matched by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def staging_panel(raw: DataFrame | Iterable[DataFrame]) -> DataFrame:
    """Twenty typed columns: key, the 18 measures in panel order and the release label."""
    frame = raw if isinstance(raw, DataFrame) else stack_releases(raw)
    return conform(frame, STAGING_COLUMNS)


def with_rates(panel: DataFrame) -> DataFrame:
    """Adds the primary-care total (NULL counted as 0) and the two-step per-10k rate."""
    return panel.withColumn(TOTAL, null_safe_total(PRIMARY_CARE)).withColumn(RATE, per_capita_rate(TOTAL, "population"))


def per_capita_rates(panel: DataFrame) -> DataFrame:
    return with_rates(panel).select(KEY, RELEASE, TOTAL, "population", RATE)


def padded_lookup_join(panel: DataFrame, area_codes: DataFrame) -> DataFrame:
    return attach_counties(panel, county_lookup(area_codes)).select(KEY, RELEASE, "county_name", "state_fips_code")


def access_fact(panel: DataFrame, area_codes: DataFrame) -> DataFrame:
    """The 24-column fact: one row per panel row and matching county row."""
    return with_rates(attach_counties(panel, county_lookup(area_codes))).select(*FACT_COLUMNS)


STAGING_PANEL_SQL = over_layers(f"SELECT {', '.join(STAGING_COLUMNS)} FROM raw_release")
PER_CAPITA_RATE_SQL = over_layers(
    "SELECT fips_st_cnty, release_year, total_primary_care_providers, population, primary_care_providers_per_10k FROM rated"
)
PADDED_LOOKUP_JOIN_SQL = over_layers("SELECT fips_st_cnty, release_year, county_name, state_fips_code FROM fact")
ACCESS_FACT_SQL = over_layers("SELECT * FROM fact")
NEWEST_RELEASE_FACT_SQL = over_layers(
    "SELECT * FROM fact WHERE release_year = (SELECT max(release_label) FROM manifest_usable WHERE release_usable)"
)
RELEASE_TABLE_SIZES_SQL = over_layers(
    "SELECT 'raw_' || replace(release_year, '-', '_') AS table_name, count(*) AS row_count, 25 AS column_count "
    "FROM raw_release GROUP BY release_year"
)
