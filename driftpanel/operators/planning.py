"""Where new safety-net sites would help most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.functions.rates import null_safe_total
from driftpanel.operators.analytics import POVERTY, competition_rank
from driftpanel.schema import KEY, RELEASE

SITES = ("fqhcs", "community_health_centers", "rural_health_clinics", "critical_access_hospitals")


def sites_and_need(fact: DataFrame) -> DataFrame:
    """People in poverty and safety-net sites of each county and release whose rows agree on both."""
    rows = fact.where(F.col(KEY).isNotNull() & (F.col("population") > 0) & (F.col(POVERTY) > 0)).select(
        RELEASE, KEY,
        (F.col("population").cast("double") * F.col(POVERTY).cast("double") / 100).alias("poor_people"),
        null_safe_total([f"(GREATEST({c}, 0))" for c in SITES]).alias("existing_sites"),
    )
    found = rows.groupBy(RELEASE, KEY).agg(*[f(c).alias(f"{n}_{c}") for c in ("poor_people", "existing_sites") for n, f in (("min", F.min), ("max", F.max))])
    agreed = found.where("min_poor_people = max_poor_people and min_existing_sites = max_existing_sites")
    return agreed.select(RELEASE, KEY, F.col("min_poor_people").alias("poor_people"), F.col("min_existing_sites").alias("existing_sites"))


def safety_net_site_plan(fact: DataFrame, sites: int = 100) -> DataFrame:
    """``sites`` new sites per release, each where most people in poverty would share one.

    A county's i-th new site is worth its poor people by its sites then. The ``sites`` of highest worth
    are placed, with all that tie with the last. A county's first site is its worthiest, so only
    counties whose first one ranks high enough are looked at further.
    """
    counties = sites_and_need(fact)

    def worth(number: F.Column) -> F.Column:
        return F.col("poor_people") / (F.col("existing_sites").cast("double") + number)

    hopeful = competition_rank(counties.withColumn("first", worth(F.lit(1))), [RELEASE], "first", False, "first_rank").where(F.col("first_rank") <= sites)
    options = hopeful.drop("first", "first_rank").withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(sites))))
    placed = competition_rank(options.withColumn("worth", worth(F.col("number"))), [RELEASE], "worth", False, "place").where(F.col("place") <= sites)
    out = placed.groupBy(RELEASE, KEY, "poor_people", "existing_sites").agg(F.count("*").cast("int").alias("new_sites"))
    return out.withColumn("people_per_site", worth(F.col("new_sites")))
