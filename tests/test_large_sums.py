"""Totals too large for their column are NULL and stop no report."""

from __future__ import annotations

from decimal import Decimal

import pytest

from driftpanel.operators import analytics
from driftpanel.schema import FACT_COLUMNS, column_type

LARGE = Decimal("9e28")


@pytest.fixture(scope="module")
def fact(spark):
    values = {"state_fips_code": "01", "release_year": "2022-2023", "primary_care_providers_per_10k": Decimal("1.00")}
    rows = []
    for i in range(4):
        people = LARGE if i < 2 else Decimal(1000)
        own = values | {"fips_st_cnty": f"0100{i}", "county_name": f"c{i}", "population": people, "state_fips_code": "01" if i < 2 else "02"}
        rows.append(tuple(own.get(c, Decimal(5) if "decimal" in column_type(c) else None) for c in FACT_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} {column_type(c)}" for c in FACT_COLUMNS)).cache()


def test_only_the_total_in_question_is_null(fact):
    got = {r.state_fips_code: r.population_total for r in analytics.state_access_summary(fact).collect()}
    assert got == {"01": None, "02": Decimal(2000)}
