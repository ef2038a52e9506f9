"""Measures by the year they describe, instead of by the release that published them.

A release carries several year columns of a measure (``np_npi_21``, ``np_npi_22``). The panel of
releases keeps one of them; here every one counts, so figures of different measures can be
compared within the same year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.functions.rates import null_safe_total, per_capita_rate
from driftpanel.functions.text import normalize_key, parse_decimal, unquote
from driftpanel.operators.extracts import Extracts, cell, materialize
from driftpanel.schema import KEY, PRIMARY_CARE, RATE, TOTAL
from driftpanel.sources.header import counted_names, measures_by_category

YEAR_COLUMN = r"(?s)^(.*)_([0-9]{2})\z"


def year_columns(usable: DataFrame, measure_map: DataFrame) -> DataFrame:
    """One row per usable file with its measure columns: name, year and position.

    When several headers give the same measure and year, the last position wins.
    """
    names = usable.select("file_id", "category", F.explode(counted_names(F.col("header_line"))).alias("entry"))
    split = names.select(
        "file_id", "category", "entry.pos",
        F.regexp_extract("entry.name", YEAR_COLUMN, 1).alias("base_name"),
        F.regexp_extract("entry.name", YEAR_COLUMN, 2).alias("year"),
    ).where("year != ''")
    # The measure map is the fixed list of kept measures.
    found = split.join(F.broadcast(measures_by_category(measure_map)), ["category", "base_name"])
    placed = found.groupBy("file_id", "canonical_name", "year").agg(F.max("pos").cast("int").alias("position"))
    column = F.struct("canonical_name", (F.col("year").cast("int") + 2000).alias("measure_year"), "position")
    return placed.groupBy("file_id").agg(F.collect_list(column).alias("year_columns"))


def measurement_year_panel(extracts: Extracts) -> DataFrame:
    """One row per county, measure and year: the newest release's figure, and whether it changed.

    A release states a figure when all lines of the county that have one agree on it.
    """
    columns = materialize(year_columns(extracts.usable, extracts.inputs.measure_map))
    lines = extracts.parsed_lines().join(F.broadcast(columns), "file_id")
    values = F.transform(
        "year_columns",
        lambda c: F.struct(
            c["canonical_name"].alias("canonical_name"),
            c["measure_year"].alias("measure_year"),
            parse_decimal(unquote(F.try_element_at(F.col("cells"), c["position"]))).alias("value"),
        ),
    )
    long = lines.select("release_label", normalize_key(cell(KEY)).alias(KEY), F.inline(values))
    figure = [KEY, "canonical_name", "measure_year"]
    stated = (
        long.where(F.col(KEY).isNotNull() & F.col("value").isNotNull())
        .groupBy(*figure, "release_label")
        .agg(F.min("value").alias("value"), F.max("value").alias("most"))
        .where("value = most")
    )
    return stated.groupBy(*figure).agg(
        F.max_by("value", "release_label").alias("value"),
        F.max("release_label").alias("source_release"),
        F.count("*").alias("stating_releases"),
        (F.min("value") != F.max("value")).alias("revised"),
    )


def calendar_year_access(years: DataFrame) -> DataFrame:
    """Provider rate per county and calendar year, with its change since the year before.

    A year counts only when all four provider counts and a positive population are known.
    """
    needed = (*PRIMARY_CARE, "population")
    wide = (
        years.where(F.col("canonical_name").isin(*needed))
        .groupBy(KEY, "measure_year")
        .agg(*[F.max(F.when(F.col("canonical_name") == m, F.col("value"))).alias(m) for m in needed])
        .dropna(subset=list(needed))
        .where("population > 0")
    )
    rated = wide.withColumn(TOTAL, null_safe_total(PRIMARY_CARE)).withColumn(RATE, per_capita_rate(TOTAL, "population"))
    # A county has at most one row for each two-digit year.
    in_order = Window.partitionBy(KEY).orderBy("measure_year")
    follows = F.lag("measure_year").over(in_order) == F.col("measure_year") - 1
    change = F.when(follows, F.col(RATE) - F.lag(RATE).over(in_order))
    return rated.select(KEY, "measure_year", TOTAL, "population", RATE, change.cast("decimal(20,2)").alias("rate_change"))
