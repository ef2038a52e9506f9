"""Published layout of a refresh: raw Parquet folder, per-release catalog tables, views, fact table.

Everything a refresh writes lives under one destination folder, with its own catalog database
whose tables keep their files there too. A record beside the tables names the current folder of
each, so a new process finds them whatever its catalog knows. Every step replaces what it writes, so
any step can be rerun and a refresh that stopped part-way can simply be run again.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftpanel.schema import (
    COUNTY_LEVEL,
    FACT_COLUMNS,
    KEY,
    KEY_WIDTH,
    PRIMARY_CARE,
    RATE,
    RAW_COLUMNS,
    RELEASE,
    STAGING_COLUMNS,
    TOTAL,
    column_type,
    release_suffix,
)
from driftpanel.functions.rates import null_safe_total_sql, per_capita_rate_sql
from driftpanel.plans.record import next_folder, read_record, record_copy
from driftpanel.session import new_run_folder

RAW_TABLE_PREFIX = "raw_"
GAZETTEER, FACT = "area_codes", "fact_primary_care_access"
PARTITION = "release"  # raw folder partition column: release label with '-' turned into '_'


@dataclass(frozen=True)
class Destination:
    """Where one panel's published output lives: a folder and a catalog database."""

    root: str
    database: str

    @classmethod
    def at(cls, root: str, database: str | None = None) -> "Destination":
        root = root.rstrip("/")
        if database is None:
            tail = re.sub(r"[^0-9a-zA-Z_]", "_", root.rsplit("/", 1)[-1]).lower()
            database = f"panel_{tail}"[:100]
        return cls(root, database)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "refresh") -> "Destination":
        """A new destination under the session's shared checkpoint folder."""
        root = new_run_folder(spark, purpose)
        return cls(root, f"panel_{uuid.uuid4().hex[:16]}")

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def tables_path(self) -> str:
        return f"{self.root}/tables"

    @property
    def build_log_path(self) -> str:
        return f"{self.root}/build_log"

    @property
    def history_path(self) -> str:
        return f"{self.root}/refresh_history"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def release_table_name(self, label: str) -> str:
        return RAW_TABLE_PREFIX + release_suffix(label)

    @property
    def fact_table(self) -> str:
        return self.table(FACT)

    @property
    def fact_view(self) -> str:
        return self.table("fact_primary_care_access_view")

    @property
    def staging_view(self) -> str:
        return self.table("stg_panel")

    @property
    def gazetteer_table(self) -> str:
        return self.table(GAZETTEER)


def ensure_database(spark: SparkSession, dest: Destination) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dest.database}` LOCATION '{dest.root}/catalog'")


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified.replace("`", ""))


# ---- raw release folder ----


def write_release_partitions(raw_rows: DataFrame, dest: Destination) -> None:
    """Write raw release rows, replacing only the releases present in ``raw_rows``.

    Partitions are named ``release=<label with '_'>``; the files keep ``release_year`` too.
    Rows are sorted by key within each task so files carry tight key ranges. Dynamic
    overwrite stages the new files and swaps whole partitions at commit, so a stopped write
    leaves the earlier partition in place.
    """
    (
        raw_rows.withColumn(PARTITION, F.translate(RELEASE, "-", "_"))
        .sortWithinPartitions(PARTITION, KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(dest.raw_path)
    )


def read_release_partitions(spark: SparkSession, dest: Destination, label: str | None = None) -> DataFrame:
    """Raw rows from the folder in published column order, optionally for one release."""
    frame = spark.read.parquet(dest.raw_path)
    if label is not None:
        frame = frame.where(F.col(PARTITION) == release_suffix(label))
    return frame.select(*RAW_COLUMNS)


# ---- catalog tables ----


def replace_table(
    spark: SparkSession, frame: DataFrame, dest: Destination, name: str, partition: str | None = None, clustered_by: str | None = None
) -> None:
    """Replace the rows and schema of a table, optionally partitioned and bucketed by a column.

    The rows go to the one of the table's two folders that is not in use. A run stopped during
    the write leaves the table as it was and nothing that is in the way of the next run.
    """
    folder = next_folder(read_record(spark, dest.tables_path), name)
    writer = frame.write.format("parquet").mode("overwrite").option("path", f"{dest.tables_path}/{folder}")
    if partition:
        writer = writer.partitionBy(partition)
    buckets = None
    if clustered_by:
        buckets = bucket_count(spark)
        writer = writer.bucketBy(buckets, clustered_by).sortBy(clustered_by)
    arriving = dest.table(f"_arriving_{name}")
    spark.sql(f"DROP TABLE IF EXISTS {arriving}")
    writer.saveAsTable(arriving)
    spark.sql(f"DROP TABLE {arriving}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
    record_copy(spark, dest.tables_path, name, folder, columns=columns, partition=partition, clustered_by=clustered_by, buckets=buckets)
    attach_table(spark, dest, name)


def attach_table(spark: SparkSession, dest: Destination, name: str) -> None:
    """Let the catalog's table ``name`` be the copy that the record names."""
    entry = read_record(spark, dest.tables_path)[name]
    layout = ""
    if entry["partition"]:
        # An insert replaces the partitions it has rows for, whole and at its end.
        layout = f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (`{entry['partition']}`)"
    if key := entry["clustered_by"]:
        layout += f" CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {entry['buckets']} BUCKETS"
    spark.sql(f"DROP TABLE IF EXISTS {dest.table(name)}")
    spark.sql(f"CREATE TABLE {dest.table(name)} ({entry['columns']}) USING parquet{layout} LOCATION '{dest.tables_path}/{entry['folder']}'")
    if entry["partition"]:
        spark.catalog.recoverPartitions(dest.table(name).replace("`", ""))
    refresh_entry(spark, dest.table(name))


def attach_tables(spark: SparkSession, dest: Destination) -> None:
    """Add the destination's tables that this session's catalog doesn't know, as in a new process."""
    names = read_record(spark, dest.tables_path)
    if names:
        ensure_database(spark, dest)
    for name in names:
        if not table_exists(spark, dest.table(name)):
            attach_table(spark, dest, name)


def register_releases(spark: SparkSession, dest: Destination) -> None:
    """Load tables of releases that only the raw folder knows, as after a restart elsewhere."""
    try:
        labels = [r[0] for r in spark.read.parquet(dest.raw_path).select(RELEASE).distinct().collect()]
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return
    for label in sorted(labels):
        if not table_exists(spark, dest.table(dest.release_table_name(label))):
            load_release_table(spark, dest, label)


def load_release_table(spark: SparkSession, dest: Destination, label: str) -> str:
    """Replace one release's catalog table with that release's rows of the raw folder."""
    name = dest.release_table_name(label)
    replace_table(spark, read_release_partitions(spark, dest, label), dest, name)
    return name


def refresh_entry(spark: SparkSession, qualified: str) -> None:
    """Drop cached file listings of a rewritten table in this session."""
    spark.catalog.refreshTable(qualified.replace("`", ""))


def table_sizes(spark: SparkSession, dest: Destination, names: list[str]) -> DataFrame:
    """One row per named table: its row count and column count."""
    frames = [
        spark.table(dest.table(n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count", F.lit(len(spark.table(dest.table(n)).columns)).alias("column_count")
        )
        for n in names
    ]
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def release_tables(spark: SparkSession, dest: Destination) -> list[str]:
    """Names of the release tables loaded into the destination's database, in label order."""
    names = [
        t.name
        for t in spark.catalog.listTables(dest.database)
        if t.name.startswith(RAW_TABLE_PREFIX) and (t.tableType or "").upper() != "VIEW"
    ]
    return sorted(names)


def load_gazetteer(spark: SparkSession, dest: Destination, area_codes: DataFrame) -> None:
    replace_table(spark, area_codes, dest, GAZETTEER)


# ---- views ----


def staging_sql(spark: SparkSession, dest: Destination) -> str:
    """Stacks every release table by column name and casts to the panel's types."""
    parts = []
    for name in release_tables(spark, dest):
        present = set(spark.table(dest.table(name)).columns)
        cols = ", ".join(
            (f"CAST(`{c}` AS {column_type(c).upper()})" if c in present else f"CAST(NULL AS {column_type(c).upper()})") + f" AS `{c}`"
            for c in STAGING_COLUMNS
        )
        parts.append(f"SELECT {cols} FROM {dest.table(name)}")
    if not parts:
        cols = ", ".join(f"CAST(NULL AS {column_type(c).upper()}) AS `{c}`" for c in STAGING_COLUMNS)
        parts.append(f"SELECT {cols} WHERE FALSE")
    return "\nUNION ALL\n".join(parts)


def fact_sql(panel: str, gazetteer: str) -> str:
    """The access fact over a panel relation and a gazetteer relation, as Spark SQL."""
    measures = {c: f"p.`{c}`" for c in STAGING_COLUMNS}
    select = []
    for c in FACT_COLUMNS:
        if c in ("county_name", "state_fips_code"):
            select.append(f"c.`{c}`")
        elif c == TOTAL:
            select.append(f"p.`{TOTAL}`")
        elif c == RATE:
            select.append(f"{per_capita_rate_sql(TOTAL, 'population')} AS `{RATE}`")
        else:
            select.append(measures[c])
    padded = f"CASE WHEN length(p.`{KEY}`) < {KEY_WIDTH} THEN lpad(p.`{KEY}`, {KEY_WIDTH}, '0') ELSE p.`{KEY}` END"
    return (
        "WITH counties AS (\n"
        f"  SELECT county_fips_code AS code, area_name AS county_name, state_fips_code FROM {gazetteer}\n"
        f"  WHERE summary_level = '{COUNTY_LEVEL}'\n"
        "), p AS (\n"
        f"  SELECT *, {null_safe_total_sql(PRIMARY_CARE)} AS `{TOTAL}` FROM {panel}\n"
        ")\n"
        f"SELECT {', '.join(select)}\n"
        f"FROM p LEFT JOIN counties c ON {padded} = c.code"
    )


def create_staging_view(spark: SparkSession, dest: Destination) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {dest.staging_view} AS\n{staging_sql(spark, dest)}")


def create_fact_view(spark: SparkSession, dest: Destination) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {dest.fact_view} AS\n{fact_sql(dest.staging_view, dest.gazetteer_table)}")


# ---- fact table ----


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as a shuffle has partitions, so that joins can use the buckets as they are."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _clustered(frame: DataFrame, buckets: int) -> DataFrame:
    """Bring the rows of each release and bucket together, so that few files are written.

    The shuffle is a rebalancing one: small buckets share a task, and one that a common or NULL
    key makes large is dealt to several.
    """
    bucketed = frame.withColumn("_bucket", F.pmod(F.hash(KEY), F.lit(buckets)))
    return bucketed.hint("rebalance", RELEASE, "_bucket").drop("_bucket")


def write_fact_table(spark: SparkSession, dest: Destination, releases: list[str] | None = None) -> None:
    """Store the fact partitioned by release and bucketed by county code.

    Without ``releases``, or where no fact is stored yet, the table gets all rows of the fact
    view; otherwise only those releases' partitions are replaced and every other one stays.
    """
    fact = spark.table(dest.fact_view)
    if releases is None or not table_exists(spark, dest.fact_table):
        replace_table(spark, _clustered(fact, bucket_count(spark)), dest, FACT, RELEASE, KEY)
    else:
        store_fact_rows(spark, dest, fact.where(F.col(RELEASE).isin(releases)))


def store_fact_rows(spark: SparkSession, dest: Destination, fact: DataFrame) -> None:
    """Put rows into the stored fact, in place of all it had of the same releases."""
    if not table_exists(spark, dest.fact_table):
        replace_table(spark, _clustered(fact, bucket_count(spark)), dest, FACT, RELEASE, KEY)
        return
    buckets = read_record(spark, dest.tables_path)[FACT]["buckets"]
    columns = [c for c in FACT_COLUMNS if c != RELEASE]
    _clustered(fact.select(*columns, RELEASE), buckets).write.insertInto(dest.fact_table, overwrite=True)
    refresh_entry(spark, dest.fact_table)


def read_fact_table(spark: SparkSession, dest: Destination) -> DataFrame:
    """The stored fact in published column order (the partition column moves back to 4th).

    A destination without a stored fact has no rows.
    """
    attach_tables(spark, dest)
    if not table_exists(spark, dest.fact_table):
        return spark.createDataFrame([], ", ".join(f"{c} {column_type(c)}" for c in FACT_COLUMNS))
    return spark.table(dest.fact_table).select(*FACT_COLUMNS)
