"""The county access panel's fixed vocabulary: key, geography, measures and output layouts.

Which header a measure is read from is data (the ``measure_map`` table and each release's
suffix priority). What the published tables look like is fixed here, so every release
partition, catalog table and view has the same columns in the same order.
"""

from __future__ import annotations

KEY = "fips_st_cnty"
RELEASE = "release_year"
KEY_WIDTH = 5

# Optional descriptive columns carried by the professions extract only.
GEOGRAPHY = ("st_name", "st_name_abbrev", "cnty_name", "fips_st", "fips_cnty")
GEOGRAPHY_CATEGORY = "hp"

CATEGORIES = ("hp", "hf", "pop")

MEASURE_TYPE = "decimal(38,9)"
RATE_TYPE = "decimal(19,2)"

# The 18 canonical measures in the order of the staging panel (six per category: hp, hf, pop).
STAGING_MEASURES = (
    "primary_care_mds",
    "primary_care_dos",
    "nurse_practitioners",
    "physician_assistants",
    "dentists_private_practice",
    "psychiatrists",
    "fqhcs",
    "community_health_centers",
    "short_term_gen_hospitals",
    "hospital_beds",
    "critical_access_hospitals",
    "rural_health_clinics",
    "population",
    "population_65plus",
    "pct_below_poverty",
    "pct_uninsured_under65",
    "median_household_income",
    "unemployment_rate",
)

# Raw release tables list their measures alphabetically.
RAW_MEASURES = tuple(sorted(STAGING_MEASURES))

RAW_COLUMNS = (KEY, *GEOGRAPHY, *RAW_MEASURES, RELEASE)
STAGING_COLUMNS = (KEY, *STAGING_MEASURES, RELEASE)

# Provider counts that make up the primary-care total.
PRIMARY_CARE = ("primary_care_mds", "primary_care_dos", "nurse_practitioners", "physician_assistants")
TOTAL = "total_primary_care_providers"
RATE = "primary_care_providers_per_10k"

FACT_COLUMNS = (
    KEY,
    "county_name",
    "state_fips_code",
    RELEASE,
    "primary_care_mds",
    "primary_care_dos",
    "nurse_practitioners",
    "physician_assistants",
    TOTAL,
    "fqhcs",
    "community_health_centers",
    "rural_health_clinics",
    "critical_access_hospitals",
    "population",
    "population_65plus",
    "pct_below_poverty",
    "pct_uninsured_under65",
    "unemployment_rate",
    "median_household_income",
    RATE,
    "dentists_private_practice",
    "psychiatrists",
    "hospital_beds",
    "short_term_gen_hospitals",
)

# Gazetteer level that marks a county row.
COUNTY_LEVEL = "050"

# Default cutoff separating the first build from late re-deliveries.
DEFAULT_CORRECTION_CUTOFF = "2025-01-31 00:00:00+00:00"


def release_suffix(label: str) -> str:
    """Name fragment for a release: ``2022-2023`` becomes ``2022_2023``."""
    return label.replace("-", "_")


def column_type(name: str) -> str:
    """Spark SQL type of a published column."""
    if name == RATE:
        return RATE_TYPE
    if name in STAGING_MEASURES or name == TOTAL:
        return MEASURE_TYPE
    return "string"
