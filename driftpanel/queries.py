"""Runnable jobs: each takes a session and the folder holding the input tables.

Jobs that publish output (raw partitions, catalog tables, views, the fact table) write to a
fresh destination under the session's shared checkpoint folder and return what they wrote,
read back. The others return lazy DataFrames over the inputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftpanel.schema import DEFAULT_CORRECTION_CUTOFF, FACT_COLUMNS, KEY, STAGING_COLUMNS
from driftpanel.operators import analytics, counties, planning, quality, years
from driftpanel.operators.corrections import correction_diff as diff_deliveries
from driftpanel.operators.extracts import Extracts
from driftpanel.operators.joins import category_outer_join as outer_join_ids
from driftpanel.operators.joins import county_lookup as lookup_rows
from driftpanel.operators.joins import lines_per_key, pair_categories, paired_row_counts, raw_release_rows
from driftpanel.operators.panel import access_fact as fact_rows
from driftpanel.operators.panel import padded_lookup_join as lookup_join
from driftpanel.operators.panel import per_capita_rates, staging_panel as stack_panel
from driftpanel.plans import catalog, gate, refresh
from driftpanel.plans.catalog import Destination
from driftpanel.session import new_run_folder
from driftpanel.sources.header import RESOLUTION_COLUMNS, header_drift, warn_unresolved
from driftpanel.sources.manifest import MANIFEST_COLUMNS, warn_skipped
from driftpanel.sources.tables import Inputs, read_inputs

log = logging.getLogger("driftpanel")

PUBLISH_URI_SETTING = "spark.driftpanel.publish.uri"


@dataclass
class Layers:
    """Every layer of the panel for one set of inputs, built lazily (the narrow line table is
    checkpointed once, on first use)."""

    inputs: Inputs
    extracts: Extracts
    _fact: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def of(cls, inputs: Inputs) -> "Layers":
        return cls(inputs, Extracts.of(inputs))

    @property
    def paired(self) -> DataFrame:
        return pair_categories(self.extracts.narrow_lines(), self.extracts.measures())

    @property
    def raw(self) -> DataFrame:
        return raw_release_rows(self.paired)

    @property
    def panel(self) -> DataFrame:
        return stack_panel(self.raw)

    @property
    def fact(self) -> DataFrame:
        """The access fact, written once to the shared folder and read back.

        Reports over the fact read it several times (rank tables, joins back to rows), so
        they share one stored copy instead of each rebuilding it from the extracts.
        """
        if self._fact is None:
            spark = self.inputs.release_files.sparkSession
            path = new_run_folder(spark, "fact")
            built = fact_rows(self.panel, self.inputs.area_codes)
            built.write.parquet(path)
            self._fact = spark.read.schema(built.schema).parquet(path)
        return self._fact

    @property
    def lookup(self) -> DataFrame:
        return lookup_rows(self.inputs.area_codes)


def _layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.of(read_inputs(spark, folder))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder).fact


# ---- manifest and headers ----


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    extracts = Extracts.of(read_inputs(spark, folder))
    warn_skipped(extracts.manifest)
    return extracts.manifest.select(*MANIFEST_COLUMNS)


def suffix_resolution(spark: SparkSession, folder: str) -> DataFrame:
    extracts = Extracts.of(read_inputs(spark, folder))
    warn_unresolved(extracts.resolution)
    return extracts.resolution.select(*RESOLUTION_COLUMNS)


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    extracts = Extracts.of(inputs)
    return header_drift(extracts.usable, extracts.manifest, inputs.measure_map)


# ---- reading lines ----


def wide_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return Extracts.of(read_inputs(spark, folder)).csv_cells()


def key_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return Extracts.of(read_inputs(spark, folder)).keys().select("file_id", "line_id", "raw_key", KEY)


def measure_coercion(spark: SparkSession, folder: str) -> DataFrame:
    values = Extracts.of(read_inputs(spark, folder)).measure_values()
    return values.select("file_id", "line_id", "canonical_name", "value")


def county_geography(spark: SparkSession, folder: str) -> DataFrame:
    return Extracts.of(read_inputs(spark, folder)).geography()


def category_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    return outer_join_ids(_layers(spark, folder).paired)


# ---- publishing jobs ----


def _refresh(spark: SparkSession, folder: str, stop_after: str | None, purpose: str) -> Destination:
    dest = Destination.fresh(spark, purpose)
    refresh.refresh(spark, read_inputs(spark, folder), dest, stop_after=stop_after)
    return dest


def build_release(spark: SparkSession, folder: str) -> DataFrame:
    dest = _refresh(spark, folder, "releases", "build")
    return catalog.read_release_partitions(spark, dest)


def release_parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every usable release, then writes the newest one again: still one copy each."""
    inputs = read_inputs(spark, folder)
    dest = Destination.fresh(spark, "raw")
    result = refresh.refresh(spark, inputs, dest, stop_after="releases")
    if result.built:
        refresh.refresh(spark, inputs, dest, releases=[result.built[-1]], stop_after="releases")
    return catalog.read_release_partitions(spark, dest)


def release_table_load(spark: SparkSession, folder: str) -> DataFrame:
    dest = Destination.fresh(spark, "tables")
    result = refresh.refresh(spark, read_inputs(spark, folder), dest, stop_after="tables")
    return catalog.table_sizes(spark, dest, result.loaded)


def staging_panel(spark: SparkSession, folder: str) -> DataFrame:
    dest = _refresh(spark, folder, "views", "staging")
    return spark.table(dest.staging_view).select(*STAGING_COLUMNS)


def view_sink(spark: SparkSession, folder: str) -> DataFrame:
    dest = _refresh(spark, folder, "views", "views")
    return spark.table(dest.fact_view).select(*FACT_COLUMNS)


def access_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the fact from the extracts and stores it alone, without the layers before it."""
    dest = Destination.fresh(spark, "fact")
    layers = _layers(spark, folder)
    layers.extracts.warn()
    catalog.ensure_database(spark, dest)
    catalog.store_fact_rows(spark, dest, fact_rows(layers.panel, layers.inputs.area_codes))
    return catalog.read_fact_table(spark, dest)


def clustered_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    return access_fact(spark, folder)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.full_refresh(spark, read_inputs(spark, folder), Destination.fresh(spark, "refresh"))


def single_release_rebuild(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    """Full refresh, then rebuild one release (default: the newest usable one) on its own."""
    inputs = read_inputs(spark, folder)
    dest = Destination.fresh(spark, "rebuild")
    result = refresh.refresh(spark, inputs, dest)
    if label is None:
        usable = result.extracts.usable_releases()
        label = usable[-1] if usable else ""
    return refresh.single_release_rebuild(spark, inputs, dest, label)


def late_correction_refresh(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CORRECTION_CUTOFF) -> DataFrame:
    return refresh.late_correction_refresh(spark, read_inputs(spark, folder), Destination.fresh(spark, "late"), cutoff)


def refresh_restart(spark: SparkSession, folder: str, stopped_after: str = "tables") -> DataFrame:
    return refresh.restarted_refresh(spark, read_inputs(spark, folder), Destination.fresh(spark, "restart"), stopped_after)


def publish_release(spark: SparkSession, folder: str, uri: str | None = None) -> DataFrame:
    """Publish raw releases under ``raw/`` at ``uri`` (or the ``spark.driftpanel.publish.uri``
    setting, or a folder beside the run's output when neither is given)."""
    from driftpanel.plans.publish import publish_releases

    inputs = read_inputs(spark, folder)
    dest = Destination.fresh(spark, "publish")
    result = refresh.refresh(spark, inputs, dest, stop_after="releases")
    target = uri or spark.conf.get(PUBLISH_URI_SETTING, None) or f"{dest.root}/remote"
    return publish_releases(spark, dest, result.built, target)


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantined lines to a side table and returns it."""
    dest = Destination.fresh(spark, "quarantine")
    flagged = quality.malformed_lines(Extracts.of(read_inputs(spark, folder)))
    path = f"{dest.root}/quarantine"
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("file_id", "line_id", "reason", "field_count", "header_width")


# ---- lazy reports over the layers ----


def county_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_rows(read_inputs(spark, folder).area_codes)


def padded_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return lookup_join(layers.panel, layers.inputs.area_codes)


def per_capita_rate(spark: SparkSession, folder: str) -> DataFrame:
    return per_capita_rates(_layers(spark, folder).panel)


def fact_change_log(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CORRECTION_CUTOFF) -> DataFrame:
    """Fact rows that deliveries after ``cutoff`` changed; only the releases they belong to are built."""
    inputs = read_inputs(spark, folder)
    late = inputs.release_files.where(F.col("delivered_at") > F.lit(cutoff).cast("timestamp")).select("release_label").distinct()
    changed = [r.release_label for r in late.collect()]
    before, after = (Layers(i, Extracts.of(i).only(changed)).fact for i in (inputs.delivered_by(cutoff), inputs))
    return analytics.fact_change_log(before, after)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    extracts = Extracts.of(read_inputs(spark, folder))
    return quality.ingest_audit(extracts, paired_row_counts(lines_per_key(extracts.narrow_lines())))


def extract_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extract_column_profile(Extracts.of(read_inputs(spark, folder)))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(Extracts.of(read_inputs(spark, folder)))


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_spelling_variants(Extracts.of(read_inputs(spark, folder)))


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_coverage(lines_per_key(Extracts.of(read_inputs(spark, folder)).narrow_lines()))


def unmatched_counties(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unmatched_counties(_fact(spark, folder))


def lookup_orphans(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return quality.lookup_orphans(layers.lookup, layers.panel, layers.extracts.usable_releases())


def lookup_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_duplicates(lookup_rows(read_inputs(spark, folder).area_codes))


def measure_completeness(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return quality.measure_completeness(layers.panel, layers.extracts.resolution)


def correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    return diff_deliveries(read_inputs(spark, folder))


def state_code_check(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return quality.state_code_check(layers.raw, layers.lookup)


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    raw = layers.raw
    panel = stack_panel(raw)
    return quality.row_reconciliation(layers.extracts, raw, panel, fact_rows(panel, layers.inputs.area_codes))


def panel_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    return quality.panel_unpivot(_layers(spark, folder).panel)


def county_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.county_comparison(_fact(spark, folder))


def release_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.release_trend(_fact(spark, folder))


def state_access_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_access_summary(_fact(spark, folder))


def national_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.national_rollup(_fact(spark, folder))


def underserved_top_k(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    return analytics.underserved_top_k(_fact(spark, folder), k)


def rate_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rate_deciles(_fact(spark, folder))


def rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return analytics.rank_shift(layers.fact, layers.extracts.usable_releases())


def growth_leaders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.growth_leaders(_fact(spark, folder), k)


def balanced_panel(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return analytics.balanced_panel(layers.fact, layers.extracts.usable_releases())


def release_pivot(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return analytics.release_pivot(layers.fact, layers.extracts.usable_releases())


def state_relative_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_relative_rate(_fact(spark, folder))


def state_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_trend(_fact(spark, folder))


def provider_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.provider_mix_by_state(_fact(spark, folder))


def facility_supply_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.facility_supply_summary(_fact(spark, folder))


def provider_rates_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.provider_rates_by_type(_fact(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_rate_quantiles(_fact(spark, folder))


def approx_distinct_counties(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_counties(_fact(spark, folder))


def provider_gap_to_target(spark: SparkSession, folder: str, target_rate: float | None = None) -> DataFrame:
    return analytics.provider_gap_to_target(_fact(spark, folder), target_rate)


def safety_net_site_plan(spark: SparkSession, folder: str, sites: int = 100) -> DataFrame:
    return planning.safety_net_site_plan(_fact(spark, folder), sites)


def measurement_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    return years.measurement_year_panel(Extracts.of(read_inputs(spark, folder)))


def calendar_year_access(spark: SparkSession, folder: str) -> DataFrame:
    return years.calendar_year_access(measurement_year_panel(spark, folder))


def gap_filled_access(spark: SparkSession, folder: str) -> DataFrame:
    return counties.gap_filled_access(_fact(spark, folder))


def county_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the dimension as a catalog table and returns it."""
    dest = Destination.fresh(spark, "counties")
    catalog.ensure_database(spark, dest)
    catalog.replace_table(spark, counties.county_dimension(Extracts.of(read_inputs(spark, folder))), dest, "county_dimension")
    return spark.table(dest.table("county_dimension"))


def yearly_refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.replay_deliveries(spark, read_inputs(spark, folder), Destination.fresh(spark, "history"))


def gated_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every delivery to the fact if the rebuilt release passes its checks; one row each."""
    return gate.gated_refresh(spark, read_inputs(spark, folder), Destination.fresh(spark, "gated"))
