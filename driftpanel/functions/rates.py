"""Exact provider totals and per-capita rates.

The rate divides first, keeps the quotient to nine decimals (half away from zero), then scales
by 10,000 and rounds to two decimals. Spark shrinks the scale of wide decimal sums and
quotients, so operands are narrowed first to keep every step exact:

* each addend is cast to ``decimal(35,9)`` so four of them sum to ``decimal(38,9)`` without
  losing a digit;
* the numerator of the division is cast to ``decimal(29,9)``, which makes Spark type the
  quotient as ``decimal(38,9)``: one half-up rounding at the ninth decimal.

Larger values take Spark's own wide types, which keep six decimals or more. A total or rate
that doesn't fit its column is NULL; no value stops a job.

The expressions are SQL text so that DataFrame code (through ``F.expr``) and catalog views
share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftpanel.schema import MEASURE_TYPE, RATE_TYPE

PER = 10000
# Values below these fit the narrowed types.
NARROW_ADDEND = "1" + "0" * 26
NARROW_COUNT = "1" + "0" * 20
NARROW_SCALED = "1" + "0" * 16


def _q(name: str) -> str:
    return name if name.startswith("(") else f"`{name}`"


def null_safe_total_sql(columns: Sequence[str]) -> str:
    """SQL for the sum of ``columns`` with NULL counted as zero, as ``decimal(38,9)``."""
    narrow = " + ".join(f"COALESCE(CAST({_q(c)} AS DECIMAL(35,9)), 0)" for c in columns)
    wide = " + ".join(f"COALESCE({_q(c)}, 0)" for c in columns)
    fits = " AND ".join(f"COALESCE(ABS({_q(c)}), 0) < {NARROW_ADDEND}" for c in columns)
    return f"(CASE WHEN {fits} THEN CAST(({narrow}) AS {MEASURE_TYPE}) ELSE TRY_CAST(({wide}) AS {MEASURE_TYPE}) END)"


def per_capita_rate_sql(count_sql: str, population_sql: str, two_step: bool = True) -> str:
    """SQL for count per 10,000 people, NULL unless population is positive."""
    count_sql, population_sql = _q(count_sql), _q(population_sql)
    if two_step:
        quotient = f"(CAST({count_sql} AS DECIMAL(29,9)) / {population_sql})"
        scaled = f"TRY_MULTIPLY({quotient}, CAST({PER} AS DECIMAL(5,0)))"
    else:
        scaled = f"(CAST({count_sql} AS DECIMAL(25,9)) * CAST({PER} AS DECIMAL(5,0)) / {population_sql})"
    wide = f"TRY_MULTIPLY(TRY_DIVIDE({count_sql}, {population_sql}), CAST({PER} AS DECIMAL(5,0)))"
    return (
        f"(CASE WHEN {population_sql} > 0 AND ABS({count_sql}) < {NARROW_COUNT if two_step else NARROW_SCALED}"
        f" THEN TRY_CAST(ROUND({scaled}, 2) AS {RATE_TYPE})"
        f" WHEN {population_sql} > 0 THEN TRY_CAST(ROUND({wide}, 2) AS {RATE_TYPE}) END)"
    )


def null_safe_total(columns: Sequence[str]) -> Column:
    return F.expr(null_safe_total_sql(columns))


def per_capita_rate(count_sql: str, population_sql: str, two_step: bool = True) -> Column:
    return F.expr(per_capita_rate_sql(count_sql, population_sql, two_step))
