"""Reading the extracts: from raw CSV lines to keys, measures and geography.

The plan for a set of deliveries is:

1. the manifest picks the counting, usable file of each release and category;
2. header resolution turns each file's header into positions of the wanted fields, one small
   ``layouts`` row per file;
3. the lines of usable files are joined to their layout (a broadcast of one row per file, so
   lines of replaced or unusable deliveries drop out) and split into fields once;
4. only the resolved fields are kept, cleaned and typed.

Each file is read with its own header: positions come from that file's layout row, never from
another file's header.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftpanel.schema import GEOGRAPHY, GEOGRAPHY_CATEGORY, KEY
from driftpanel.functions.text import clean_label, normalize_key, parse_decimal, split_csv_line, unquote
from driftpanel.session import new_run_folder
from driftpanel.sources.header import file_layouts, resolve_headers, warn_unresolved
from driftpanel.sources.manifest import manifest, usable_files, usable_releases, warn_skipped
from driftpanel.sources.tables import Inputs
from driftpanel.sql import over_layers


def measure_categories(measure_map: DataFrame) -> dict[str, list[str]]:
    """Canonical measures per category. The measure map is a fixed list of kept measures."""
    out: dict[str, list[str]] = {}
    for r in measure_map.select(F.lower("category").alias("category"), "canonical_name").collect():
        out.setdefault(r.category, []).append(r.canonical_name)
    return {c: sorted(ms) for c, ms in out.items()}


def materialize(small: DataFrame) -> DataFrame:
    """Compute a small metadata table once and keep it as a local relation."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


def cell(name: str) -> Column:
    """Unquoted text of field ``name`` in a parsed line; NULL when unresolved or past the end."""
    position = F.try_element_at(F.col("positions"), F.lit(name))
    return unquote(F.try_element_at(F.col("cells"), position))


@dataclass
class Extracts:
    """Resolved view of one set of deliveries. Build with :meth:`of`."""

    inputs: Inputs
    manifest: DataFrame
    usable: DataFrame
    resolution: DataFrame
    layouts: DataFrame
    _narrow: DataFrame | None = field(default=None, repr=False)
    _measures: dict[str, list[str]] | None = field(default=None, repr=False)

    @classmethod
    def of(cls, inputs: Inputs) -> "Extracts":
        """Plan the deliveries: manifest, header resolution and per-file layouts.

        These are metadata, one row per delivered file (or per wanted field of a file), so
        each is computed once by Spark and then held as a small local table. Every later plan
        embeds them instead of recomputing them, which also keeps the single scan of
        ``extract_lines`` for line counts out of the line-processing plans.
        """
        man = materialize(manifest(inputs.release_files, inputs.extract_lines))
        usable = usable_files(man)
        resolution = materialize(resolve_headers(usable, inputs.measure_map))
        layouts = materialize(file_layouts(resolution))
        return cls(inputs, man, usable, resolution, layouts)

    def only(self, releases: list[str]) -> "Extracts":
        """The same deliveries restricted to the lines of ``releases``."""
        layouts = self.layouts.where(F.col("release_label").isin(releases))
        return Extracts(self.inputs, self.manifest, self.usable, self.resolution, layouts, None, self._measures)

    # ---- planning facts (small collects over the manifest) ----

    def measures(self) -> dict[str, list[str]]:
        if self._measures is None:
            self._measures = measure_categories(self.inputs.measure_map)
        return self._measures

    def usable_releases(self) -> list[str]:
        return usable_releases(self.manifest)

    def warn(self) -> None:
        """Log skipped files and releases, and unresolved measures."""
        warn_skipped(self.manifest)
        warn_unresolved(self.resolution)

    # ---- line level ----

    def parsed_lines(self) -> DataFrame:
        """Lines of usable files with their layout and split fields (``cells``)."""
        # One layout row per usable file: bounded by the manifest, so broadcasting is safe. The
        # ids are also given as values, which prunes the scan to the files wanted.
        wanted = [r.file_id for r in self.layouts.select("file_id").collect()]
        lines = self.inputs.extract_lines.where(F.col("file_id").isin(wanted)).join(F.broadcast(self.layouts), "file_id")
        return lines.withColumn("cells", split_csv_line(F.col("line")))

    def csv_cells(self) -> DataFrame:
        """One row per line and resolved field: the field text after unquoting."""
        exploded = self.parsed_lines().select("file_id", "line_id", "cells", F.explode("fields").alias("f"))
        return exploded.select(
            "file_id",
            "line_id",
            F.col("f.field").alias("field"),
            unquote(F.try_element_at(F.col("cells"), F.col("f.header_position"))).alias("cell"),
        )

    def keys(self) -> DataFrame:
        """One row per line: raw key text and the normalized county code."""
        raw = cell(KEY)
        return self.parsed_lines().select(
            "file_id", "line_id", "release_label", "category", "line",
            raw.alias("raw_key"), normalize_key(raw).alias(KEY),
        )

    def measure_values(self) -> DataFrame:
        """One row per line and resolved measure: the exact decimal value."""
        exploded = self.parsed_lines().select(
            "file_id", "line_id", "release_label", "category", "cells", "positions",
            F.explode(F.filter("fields", lambda f: f["kind"] == "measure")).alias("f"),
        )
        raw = unquote(F.try_element_at(F.col("cells"), F.col("f.header_position")))
        return exploded.select(
            "file_id", "line_id", "release_label", "category",
            normalize_key(cell(KEY)).alias(KEY),
            F.col("f.canonical_name").alias("canonical_name"),
            parse_decimal(raw).alias("value"),
        )

    def geography(self) -> DataFrame:
        """One row per line of a usable professions file, with its cleaned geography labels."""
        hp = self.parsed_lines().where(F.col("category") == GEOGRAPHY_CATEGORY)
        return hp.select(
            "file_id", "line_id", "release_label",
            normalize_key(cell(KEY)).alias(KEY),
            *[clean_label(cell(g)).alias(g) for g in GEOGRAPHY],
        )

    def narrow_lines(self) -> DataFrame:
        """Every usable line reduced to ids, key, geography and its category's measures.

        The category joins read this once per category, so it is written once as Parquet
        partitioned by category into the shared checkpoint folder: the wide lines are scanned
        and split a single time, the lineage is cut at a small typed table, and each join side
        reads only its own category's files and columns.
        """
        if self._narrow is None:
            all_measures = sorted(m for ms in self.measures().values() for m in ms)
            lines = self.parsed_lines().select(
                "release_label", "file_id", "line_id",
                normalize_key(cell(KEY)).alias(KEY),
                *[clean_label(cell(g)).alias(g) for g in GEOGRAPHY],
                *[parse_decimal(cell(m)).alias(m) for m in all_measures],
                "category",
            )
            spark = lines.sparkSession
            path = new_run_folder(spark, "lines")
            lines.write.partitionBy("category").parquet(path)
            self._narrow = spark.read.schema(lines.schema).parquet(path)
        return self._narrow


WIDE_CSV_SCAN_SQL = over_layers("SELECT file_id, line_id, field, cell FROM cells")
KEY_NORMALIZATION_SQL = over_layers("SELECT file_id, line_id, raw_key, fips_st_cnty FROM all_lines")
MEASURE_COERCION_SQL = over_layers("SELECT file_id, line_id, canonical_name, value FROM measure_cells")
COUNTY_GEOGRAPHY_SQL = over_layers(
    "SELECT file_id, line_id, release_label, fips_st_cnty, st_name, st_name_abbrev, cnty_name, fips_st, fips_cnty "
    "FROM all_lines WHERE category = 'hp'"
)
