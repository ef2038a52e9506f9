"""Questions asked of the access fact: ranks, trends, state summaries and roll-ups.

Scale notes:

* Ranks never sort a whole release's rows in one task. Rows are first reduced to their
  distinct values with counts (a map-side combined aggregate); the distinct values are cut
  into ranges at approximate quantiles, running counts are taken per range in parallel and
  offset by a small running sum over range totals; rows get their rank back through a left
  join on the value. A value shared by many rows is one row in the rank table.
* Per-county history first aggregates to one row per county and release, so a county with
  many repeated rows cannot overload the window that finds its previous release.
* State and release groupings aggregate with partial (map-side) aggregation; the small
  per-state tables joined back to rows have one row per state and release.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.schema import KEY, MEASURE_TYPE, RATE, RELEASE, TOTAL, release_suffix
from driftpanel.functions.rates import per_capita_rate
from driftpanel.sql import over_layers

UNINSURED = "pct_uninsured_under65"
POVERTY = "pct_below_poverty"


def exact_difference(a: Column, b: Column) -> Column:
    """``a - b`` for two ``decimal(38,9)`` values, typed ``decimal(38,9)``.

    Exact below 10**28; beyond it the ninth decimal may go, and what doesn't fit is NULL.
    """
    limit = F.lit("1" + "0" * 28).cast("decimal(38,0)")
    narrow = (a.cast("decimal(37,9)") - b.cast("decimal(37,9)")).cast(MEASURE_TYPE)
    return F.when((F.abs(a) < limit) & (F.abs(b) < limit), narrow).otherwise((a - b).try_cast(MEASURE_TYPE))


RANK_BUCKETS = 256


def rank_table(rows: DataFrame, by: Sequence[str], value: str, ascending: bool = True, name: str = "rank") -> DataFrame:
    """One row per group and distinct non-NULL value with its competition rank.

    The rank is 1 plus the number of rows in the group with a strictly better value, so ties
    share a rank and the next rank skips. Rows are first reduced to (group, value, count).
    Each group's distinct values are then cut into up to ``RANK_BUCKETS`` ranges at
    approximate quantiles, so running counts are taken inside each range in parallel and a
    small per-group running sum over range totals puts them together: no task ever holds all
    distinct values of a group.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows"))
    steps = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    edges = counts.groupBy(*by).agg(F.percentile_approx(value, steps, 10 * RANK_BUCKETS).alias("_edges"))
    # One row of range edges per group.
    cond = reduce(lambda a, b: a & b, [counts[c].eqNullSafe(edges[c]) for c in by]) if by else F.lit(True)
    edged = counts.join(F.broadcast(edges), cond).drop(*[edges[c] for c in by])
    below = F.size(F.filter("_edges", lambda e: e < F.col(value)))
    bucket = below if ascending else F.lit(RANK_BUCKETS) - below
    bucketed = edged.select(*by, value, "_rows", bucket.alias("_bucket"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    within = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_offset"))
    # One row per group and range: at most RANK_BUCKETS rows per group.
    ranked = local.join(F.broadcast(offsets), [*by, "_bucket"])
    return ranked.select(
        *[F.col(c).alias(f"_r_{c}") for c in by],
        F.col(value).alias("_r_value"),
        (F.col("_offset") + F.col("_local") + 1).cast("int").alias(name),
    )


def competition_rank(rows: DataFrame, by: Sequence[str], value: str, ascending: bool = True, name: str = "rank", ranks_of: DataFrame | None = None) -> DataFrame:
    """Adds ``name``, the competition rank of ``value`` within ``by`` (NULL for a NULL value).

    Ranks are computed over ``ranks_of`` (default: ``rows``) and attached with a left join on
    the group and value; the rank table is small, and a hot value on the row side is split by
    adaptive execution.
    """
    ranks = rank_table(rows if ranks_of is None else ranks_of, by, value, ascending, name)
    cond = reduce(
        lambda a, b: a & b,
        [rows[c].eqNullSafe(ranks[f"_r_{c}"]) for c in by] + [rows[value] == ranks["_r_value"]],
    )
    return rows.join(ranks, cond, "left").drop(*[f"_r_{c}" for c in by], "_r_value")


# ---- county ranks and history ----


def county_comparison(fact: DataFrame) -> DataFrame:
    ranked = competition_rank(fact, [RELEASE], RATE, True, "rate_rank")
    ranked = competition_rank(ranked, [RELEASE], UNINSURED, False, "uninsured_rank", ranks_of=fact)
    ranked = competition_rank(ranked, [RELEASE], POVERTY, False, "poverty_rank", ranks_of=fact)
    return ranked.select(KEY, "county_name", RELEASE, RATE, UNINSURED, POVERTY, "rate_rank", "uninsured_rank", "poverty_rank")


def underserved_top_k(fact: DataFrame, k: int = 25) -> DataFrame:
    ranked = competition_rank(fact, [RELEASE], RATE, True, "rate_rank")
    return ranked.where(F.col("rate_rank") <= k).select(RELEASE, KEY, "county_name", "population", RATE, "rate_rank")


def rate_deciles(fact: DataFrame) -> DataFrame:
    rated = fact.where(F.col(RATE).isNotNull())
    ranked = competition_rank(rated, [RELEASE], RATE, True, "rate_rank")
    sizes = rated.groupBy(RELEASE).agg(F.count(F.lit(1)).alias("_n"))
    # One row per release: a broadcast of a table bounded by the number of releases.
    with_n = ranked.join(F.broadcast(sizes), RELEASE)
    decile = (F.floor(F.lit(10) * (F.col("rate_rank").cast("long") - 1) / F.col("_n")) + 1).cast("int")
    return with_n.withColumn("decile", decile).groupBy(RELEASE, "decile").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min(RATE).alias("min_rate"),
        F.max(RATE).alias("max_rate"),
        F.try_sum("population").alias("population_total"),
    )


def _history(fact: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per county and release: row count, and each value when the county has exactly one row."""
    keyed = fact.where(F.col(KEY).isNotNull())
    single = F.count(F.lit(1)) == 1
    return keyed.groupBy(KEY, RELEASE).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.when(single, F.max(v)).alias(v) for v in values]
    )


def release_trend_rows(fact: DataFrame) -> DataFrame:
    """Trend rows with the fact row's county name kept for later reports."""
    values = [RATE, UNINSURED, POVERTY]
    history = _history(fact, values)
    earlier = Window.partitionBy(KEY).orderBy(RELEASE)
    prev = history.select(
        KEY,
        RELEASE,
        F.lag(RELEASE).over(earlier).alias("previous_release"),
        *[F.lag(v).over(earlier).alias(f"_prev_{v}") for v in values],
    )
    rows = fact.where(F.col(KEY).isNotNull()).join(prev, [KEY, RELEASE])
    return rows.select(
        KEY,
        RELEASE,
        "previous_release",
        RATE,
        (F.col(RATE) - F.col(f"_prev_{RATE}")).cast("decimal(20,2)").alias("rate_change"),
        exact_difference(F.col(UNINSURED), F.col(f"_prev_{UNINSURED}")).alias("uninsured_change"),
        exact_difference(F.col(POVERTY), F.col(f"_prev_{POVERTY}")).alias("poverty_change"),
        "county_name",
    )


def release_trend(fact: DataFrame) -> DataFrame:
    return release_trend_rows(fact).drop("county_name")


def growth_leaders(fact: DataFrame, k: int = 10) -> DataFrame:
    trend = release_trend_rows(fact).where(F.col("rate_change").isNotNull())
    ranked = competition_rank(trend, [RELEASE], "rate_change", False, "leader_rank")
    return ranked.where(F.col("leader_rank") <= k).select(
        RELEASE, "previous_release", KEY, "county_name", "rate_change", "leader_rank"
    )


def rank_shift(fact: DataFrame, usable: Sequence[str]) -> DataFrame:
    """Rank moves between consecutive usable releases (labels in text order)."""
    ranked = competition_rank(fact, [RELEASE], RATE, True, "rate_rank").where(F.col(KEY).isNotNull())
    per = ranked.where(F.col("rate_rank").isNotNull()).groupBy(KEY, RELEASE).agg(
        F.count(F.lit(1)).alias("_ranked"), F.max("rate_rank").alias("_rank")
    ).where(F.col("_ranked") == 1)
    releases = sorted(usable)
    if len(releases) < 2:
        return per.select(
            KEY, F.col(RELEASE).alias("from_release"), F.col(RELEASE).alias("to_release"),
            F.col("_rank").alias("from_rank"), F.col("_rank").alias("to_rank"), F.lit(0).alias("rank_change"),
        ).where(F.lit(False))
    following = F.lit(None).cast("string")
    for earlier, later in reversed(list(zip(releases, releases[1:]))):
        following = F.when(F.col(RELEASE) == earlier, F.lit(later)).otherwise(following)
    src = per.select(KEY, F.col(RELEASE).alias("from_release"), following.alias("to_release"), F.col("_rank").alias("from_rank"))
    dst = per.select(KEY, F.col(RELEASE).alias("to_release"), F.col("_rank").alias("to_rank"))
    moved = src.where(F.col("to_release").isNotNull()).join(dst, [KEY, "to_release"])
    return moved.select(
        KEY, "from_release", "to_release", "from_rank", "to_rank", (F.col("to_rank") - F.col("from_rank")).cast("int").alias("rank_change")
    )


def balanced_panel(fact: DataFrame, usable: Sequence[str]) -> DataFrame:
    releases = sorted(usable)
    keyed = fact.where(F.col(KEY).isNotNull())
    seen = keyed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.collect_set(F.when(F.col(RELEASE).isin(releases), F.col(RELEASE))).alias("_seen"),
        F.min(RELEASE).alias("first_release"),
        F.max(RELEASE).alias("last_release"),
    )
    return seen.where(F.size("_seen") == len(releases)).select(
        KEY, F.lit(len(releases)).cast("int").alias("releases"), "fact_rows", "first_release", "last_release"
    )


def release_pivot(fact: DataFrame, usable: Sequence[str]) -> DataFrame:
    """One column per usable release with the county's rate when it has exactly one row there."""
    keyed = fact.where(F.col(KEY).isNotNull())
    columns = []
    for label in sorted(usable):
        here = F.col(RELEASE) == label
        single = F.count(F.when(here, F.lit(1))) == 1
        columns.append(F.when(single, F.max(F.when(here, F.col(RATE)))).alias(f"rate_{release_suffix(label)}"))
    return keyed.groupBy(KEY).agg(*columns) if columns else keyed.select(KEY).distinct()


# ---- state summaries ----


def _pooled(total: str, population: str) -> Column:
    return per_capita_rate(total, population)


def _weighted(share: str) -> Column:
    ok = (F.col("population") > 0) & F.col(share).isNotNull()
    num = F.sum(F.when(ok, F.col(share).cast("double") * F.col("population").cast("double")))
    den = F.sum(F.when(ok, F.col("population").cast("double")))
    return num / den


def state_access_summary(fact: DataFrame) -> DataFrame:
    positive = F.col("population") > 0
    grouped = fact.where(F.col("state_fips_code").isNotNull()).groupBy("state_fips_code", RELEASE).agg(
        F.countDistinct(KEY).alias("counties"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.try_sum("population").alias("population_total"),
        F.try_sum(TOTAL).alias("providers_total"),
        F.try_sum(F.when(positive, F.col(TOTAL))).alias("_total_pos"),
        F.try_sum(F.when(positive, F.col("population"))).alias("_population_pos"),
        _weighted(UNINSURED).alias("weighted_pct_uninsured"),
        _weighted(POVERTY).alias("weighted_pct_below_poverty"),
    )
    return grouped.select(
        "state_fips_code",
        RELEASE,
        "counties",
        "fact_rows",
        F.col("population_total").cast(MEASURE_TYPE).alias("population_total"),
        F.col("providers_total").cast(MEASURE_TYPE).alias("providers_total"),
        _pooled("_total_pos", "_population_pos").alias("pooled_rate"),
        "weighted_pct_uninsured",
        "weighted_pct_below_poverty",
    )


def national_rollup(fact: DataFrame) -> DataFrame:
    positive = F.col("population") > 0
    rolled = fact.rollup(RELEASE, "state_fips_code").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.try_sum("population").alias("population_total"),
        F.try_sum(TOTAL).alias("providers_total"),
        F.try_sum(F.when(positive, F.col(TOTAL))).alias("_total_pos"),
        F.try_sum(F.when(positive, F.col("population"))).alias("_population_pos"),
    )
    level = F.when(F.col("_level") == 0, "state").when(F.col("_level") == 1, "release").otherwise("all")
    return rolled.select(
        level.alias("rollup_level"),
        RELEASE,
        "state_fips_code",
        "fact_rows",
        F.col("population_total").cast(MEASURE_TYPE).alias("population_total"),
        F.col("providers_total").cast(MEASURE_TYPE).alias("providers_total"),
        _pooled("_total_pos", "_population_pos").alias("pooled_rate"),
    )


def state_relative_rate(fact: DataFrame) -> DataFrame:
    pooled = state_access_summary(fact).select("state_fips_code", RELEASE, F.col("pooled_rate").alias("state_pooled_rate"))
    rows = fact.where(F.col(RATE).isNotNull() & F.col("state_fips_code").isNotNull())
    # One row per state and release: two-digit state codes bound its size.
    joined = rows.join(F.broadcast(pooled), ["state_fips_code", RELEASE])
    return joined.select(
        KEY,
        "state_fips_code",
        RELEASE,
        RATE,
        "state_pooled_rate",
        (F.col(RATE) - F.col("state_pooled_rate")).cast("decimal(20,2)").alias("rate_gap"),
    )


def state_trend(fact: DataFrame) -> DataFrame:
    summary = state_access_summary(fact).select("state_fips_code", RELEASE, "pooled_rate")
    earlier = Window.partitionBy("state_fips_code").orderBy(RELEASE)
    return summary.select(
        "state_fips_code",
        RELEASE,
        F.lag(RELEASE).over(earlier).alias("previous_release"),
        "pooled_rate",
        (F.col("pooled_rate") - F.lag("pooled_rate").over(earlier)).cast("decimal(20,2)").alias("pooled_rate_change"),
    )


def provider_mix_by_state(fact: DataFrame) -> DataFrame:
    kinds = ["primary_care_mds", "primary_care_dos", "nurse_practitioners", "physician_assistants"]
    grouped = fact.where(F.col("state_fips_code").isNotNull()).groupBy("state_fips_code", RELEASE).agg(
        *[F.when(F.count(k) > 0, F.try_sum(k)).otherwise(0).cast(MEASURE_TYPE).alias(k) for k in kinds]
    )
    total = reduce(lambda a, b: a + b, [F.col(k).cast("decimal(35,9)") for k in kinds]).cast(MEASURE_TYPE)
    with_total = grouped.withColumn("total", total)
    share = (F.col("nurse_practitioners") + F.col("physician_assistants")).cast("double") / F.col("total").cast("double")
    return with_total.select(
        "state_fips_code", RELEASE, *kinds, "total", F.when(F.col("total") != 0, share).alias("non_physician_share")
    )


FACILITIES = (
    "fqhcs",
    "community_health_centers",
    "rural_health_clinics",
    "critical_access_hospitals",
    "short_term_gen_hospitals",
    "hospital_beds",
)


def facility_supply_summary(fact: DataFrame) -> DataFrame:
    positive = F.col("population") > 0
    grouped = fact.where(F.col("state_fips_code").isNotNull()).groupBy("state_fips_code", RELEASE).agg(
        *[F.try_sum(c).cast(MEASURE_TYPE).alias(c) for c in FACILITIES],
        F.try_sum(F.when(positive, F.coalesce(F.col("hospital_beds"), F.lit(0)))).alias("_beds_pos"),
        F.try_sum(F.when(positive, F.col("population"))).alias("_population_pos"),
    )
    return grouped.select("state_fips_code", RELEASE, *FACILITIES, _pooled("_beds_pos", "_population_pos").alias("beds_per_10k"))


RATE_TYPES = (
    "primary_care_mds",
    "primary_care_dos",
    "nurse_practitioners",
    "physician_assistants",
    "dentists_private_practice",
    "psychiatrists",
    "hospital_beds",
)


def provider_rates_by_type(fact: DataFrame) -> DataFrame:
    rates = [per_capita_rate(f"(COALESCE(`{c}`, 0))", "population").alias(f"{c}_per_10k") for c in RATE_TYPES]
    return fact.select(KEY, RELEASE, *rates, RATE)


# ---- coverage and data quality over the fact ----


def unmatched_counties(fact: DataFrame) -> DataFrame:
    unmatched = fact.where(F.col("county_name").isNull() & F.col("state_fips_code").isNull())
    return unmatched.groupBy(RELEASE, KEY).agg(F.count(F.lit(1)).alias("fact_rows"))


def approx_rate_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles within a rank error of ``1/accuracy`` (well inside the 1% promised)."""
    rows = fact.where(F.col(RATE).isNotNull() & F.col("state_fips_code").isNotNull())
    grouped = rows.groupBy("state_fips_code", RELEASE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(RATE, [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        "state_fips_code", RELEASE, "n", *[F.col("_q")[i].cast("decimal(19,2)").alias(p) for i, p in enumerate(["p10", "p50", "p90"])]
    )


def approx_distinct_counties(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = fact.where(F.col(KEY).isNotNull())
    return rows.groupBy("state_fips_code", RELEASE).agg(
        F.approx_count_distinct(KEY, rsd).alias("approx_counties"), F.count(F.lit(1)).alias("fact_rows")
    )


def fact_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between two versions of the fact."""
    columns = before.columns
    tagged = before.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = tagged.groupBy(*columns).agg(F.sum("_old").alias("_o"), F.sum("_new").alias("_n"))
    changed = counted.where(F.col("_o") != F.col("_n"))
    kind = F.when(F.col("_n") > F.col("_o"), "added").otherwise("removed")
    copies = F.abs(F.col("_n") - F.col("_o")).cast("bigint")
    return changed.select(kind.alias("change_kind"), copies.alias("copies"), *columns)


COUNTY_COMPARISON_SQL = over_layers(
    """SELECT fips_st_cnty, county_name, release_year, primary_care_providers_per_10k, pct_uninsured_under65, pct_below_poverty,
       CASE WHEN primary_care_providers_per_10k IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY release_year, primary_care_providers_per_10k IS NULL ORDER BY primary_care_providers_per_10k) AS INTEGER) END AS rate_rank,
       CASE WHEN pct_uninsured_under65 IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY release_year, pct_uninsured_under65 IS NULL ORDER BY pct_uninsured_under65 DESC) AS INTEGER) END AS uninsured_rank,
       CASE WHEN pct_below_poverty IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY release_year, pct_below_poverty IS NULL ORDER BY pct_below_poverty DESC) AS INTEGER) END AS poverty_rank
    FROM fact"""
)
UNMATCHED_COUNTIES_SQL = over_layers(
    "SELECT release_year, fips_st_cnty, count(*) AS fact_rows FROM fact "
    "WHERE county_name IS NULL AND state_fips_code IS NULL GROUP BY release_year, fips_st_cnty"
)


def provider_gap_to_target(fact: DataFrame, target_rate: float | None = None) -> DataFrame:
    """Primary-care providers each county would need to reach a target rate per 10,000 people.

    The target defaults to the release's pooled national rate (total providers over total
    population of rows with a positive population). ``providers_needed`` is the smallest whole
    number of extra providers that lifts the county to the target, 0 when it is already there;
    NULL without a positive population.
    """
    positive = F.col("population") > 0
    if target_rate is None:
        national = fact.groupBy(RELEASE).agg(
            per_capita_rate(
                "(TRY_SUM(CASE WHEN population > 0 THEN total_primary_care_providers END))",
                "(TRY_SUM(CASE WHEN population > 0 THEN population END))",
            ).alias("target_rate")
        )
        # One row per release.
        rows = fact.join(F.broadcast(national), RELEASE)
    else:
        rows = fact.withColumn("target_rate", F.lit(target_rate).cast("decimal(19,2)"))
    wanted = F.col("target_rate").cast("decimal(21,2)") * F.col("population").cast("decimal(38,9)") / F.lit(10000)
    needed = F.greatest(F.ceil(wanted - F.col(TOTAL)), F.lit(0))
    return rows.select(
        KEY,
        "county_name",
        "state_fips_code",
        RELEASE,
        "population",
        TOTAL,
        RATE,
        "target_rate",
        F.when(positive & F.col("target_rate").isNotNull(), needed.try_cast("bigint")).alias("providers_needed"),
    )
