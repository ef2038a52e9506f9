"""Input tables of the panel: delivery manifest, extract lines, measure map and gazetteer."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

INPUT_TABLES = ("release_files", "extract_lines", "measure_map", "area_codes")

# Schema of the delivery manifest, declared so that it can be read as a stream.
MANIFEST_SCHEMA = (
    "file_id bigint, release_label string, category string, file_path string, "
    "year_suffixes array<string>, header_line string, encoding string, delivered_at timestamp"
)


@dataclass(frozen=True)
class Inputs:
    """The four raw inputs of a refresh, as lazy DataFrames."""

    release_files: DataFrame
    extract_lines: DataFrame
    measure_map: DataFrame
    area_codes: DataFrame

    def delivered_by(self, cutoff: str) -> "Inputs":
        """The same inputs as they stood at ``cutoff``: deliveries after it are left out.

        ``cutoff`` is a timestamp literal; give it a zone offset (``+00:00``) to pin it.
        """
        at = F.lit(cutoff).cast("timestamp")
        return replace(self, release_files=self.release_files.where(F.col("delivered_at") <= at))

    def delivered_through(self, day: date) -> "Inputs":
        """The same inputs as they stood at the end of ``day`` (UTC)."""
        return replace(self, release_files=self.release_files.where(delivery_day(self.release_files) <= F.lit(day)))


def delivery_day(release_files: DataFrame) -> Column:
    """UTC date of each delivery, whatever the session's time zone.

    Times stored without a zone are UTC already.
    """
    if release_files.schema["delivered_at"].dataType == TimestampNTZType():
        return F.to_date("delivered_at")
    return F.expr("date_from_unix_date(CAST(floor(unix_seconds(delivered_at) / 86400) AS INT))")


def delivery_days(release_files: DataFrame) -> list[date]:
    """Dates with deliveries, oldest first."""
    return sorted(r.day for r in release_files.select(delivery_day(release_files).alias("day")).distinct().collect())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open the inputs stored as ``<name>.parquet`` under ``folder``."""
    return Inputs(*(read_table(spark, folder, name) for name in INPUT_TABLES))
