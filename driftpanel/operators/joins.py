"""Pairing extract lines into release rows, and labelling panel rows from the gazetteer.

Category pairing is a full outer join on (release, county code) of the hp, hf and pop lines.
Lines whose key is NULL match nothing: they are kept out of the category joins, so they never
pile up in the single shuffle partition that NULL keys hash to, and are added back as rows of
their own (read from the narrow line table, without repeating any join).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.schema import (
    CATEGORIES,
    COUNTY_LEVEL,
    GEOGRAPHY,
    GEOGRAPHY_CATEGORY,
    KEY,
    RAW_COLUMNS,
    RELEASE,
    column_type,
)
from driftpanel.functions.text import pad_code
from driftpanel.session import stage
from driftpanel.sql import over_layers

PAIR_KEYS = ["release_label", KEY]


def _typed(name: str, columns: list[str]) -> F.Column:
    return F.col(name) if name in columns else F.lit(None).cast(column_type(name)).alias(name)


# A county code whose lines make at least this many rows in a release is paired through the
# salted path, spread over this many tasks.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_SALTS = 64


def lines_per_key(narrow: DataFrame) -> DataFrame:
    """How many hp, hf and pop lines each release has for a county code: ``n_hp``, ``n_hf``, ``n_pop``.

    Counted once (map-side combined) and stored. Lines without a code are counted under NULL.
    """
    counts = narrow.groupBy(*PAIR_KEYS).agg(*[F.count(F.when(F.col("category") == c, F.lit(1))).alias(f"n_{c}") for c in CATEGORIES])
    return stage(counts, "keys")


def paired_row_counts(per_key: DataFrame) -> DataFrame:
    """Rows that pairing gives each release, worked out from ``lines_per_key`` alone."""
    alone = reduce(lambda a, b: a + b, [F.col(f"n_{c}") for c in CATEGORIES])
    product = reduce(lambda a, b: a * b, [F.greatest(F.col(f"n_{c}"), F.lit(1)) for c in CATEGORIES])
    rows = F.sum(F.when(F.col(KEY).isNull(), alone).otherwise(product))
    return per_key.groupBy("release_label").agg(rows.alias("release_rows"))


def pair_categories(
    narrow: DataFrame,
    measures: dict[str, list[str]],
    hot_rows: int = HOT_KEY_ROWS,
    salts: int = HOT_KEY_SALTS,
) -> DataFrame:
    """Full outer join of each release's hp, hf and pop lines on the county code.

    Every combination of one line per category holding the key, with NULL for a category
    without it. A key on 2 hp lines and 3 pop lines gives 6 rows; nothing is deduplicated.
    Output: the release, the key, ``<category>_line_id`` for each category, the geography of
    the hp line and each category's measures.

    Most keys take the plain path: left joins of each category onto the set of keys found in
    any of them, so the key set stays hash-partitioned on (release, key) through all three
    joins and only narrow category rows are shuffled. Keys whose product has
    ``hot_rows`` rows or more take a salted path instead, so their product is spread over ``salts``
    tasks rather than built in one.
    """
    frames = {}
    for category in CATEGORIES:
        payload = list(measures.get(category, []))
        if category == GEOGRAPHY_CATEGORY:
            payload += list(GEOGRAPHY)
        frames[category] = narrow.where(F.col("category") == category).select(
            "release_label", KEY, F.col("line_id").alias(f"{category}_line_id"), *payload
        )
    keyed = {c: f.where(F.col(KEY).isNotNull()) for c, f in frames.items()}

    # The key set of the plain path, and the list of hot keys of the salted one.
    per_key = lines_per_key(narrow).where(F.col(KEY).isNotNull()).withColumnsRenamed({f"n_{c}": f"_n_{c}" for c in CATEGORIES})
    product = reduce(lambda a, b: a * b, [F.greatest(F.col(f"_n_{c}"), F.lit(1)).cast("double") for c in CATEGORIES])
    hot = per_key.where(product >= hot_rows)
    unkeyed = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [f.where(F.col(KEY).isNull()) for f in frames.values()]
    )
    if hot.isEmpty():
        plain = reduce(lambda left, right: left.join(right, PAIR_KEYS, "left"), keyed.values(), per_key.select(*PAIR_KEYS))
        return plain.unionByName(unkeyed, allowMissingColumns=True)

    cold_keys = per_key.where(product < hot_rows).select(*PAIR_KEYS)
    cold_lines = [f.join(hot.select(*PAIR_KEYS), PAIR_KEYS, "left_anti") for f in keyed.values()]
    cold = reduce(lambda left, right: left.join(right, PAIR_KEYS, "left"), cold_lines, cold_keys)

    salted = hot.select(*PAIR_KEYS, *[f"_n_{c}" for c in CATEGORIES])
    choose = F.lit(CATEGORIES[-1])
    for c in reversed(CATEGORIES[:-1]):
        others = [F.col(f"_n_{c}") >= F.col(f"_n_{o}") for o in CATEGORIES if o != c]
        choose = F.when(reduce(lambda a, b: a & b, others), F.lit(c)).otherwise(choose)
    salted = salted.withColumn("_salted", choose)
    sides = []
    for c, f in keyed.items():
        lines = f.join(salted.select(*PAIR_KEYS, "_salted"), PAIR_KEYS)
        missing = salted.where(F.col(f"_n_{c}") == 0).select(*PAIR_KEYS, "_salted")
        rows = lines.unionByName(missing, allowMissingColumns=True)
        spread = F.when(
            F.col("_salted") == c, F.array(F.pmod(F.xxhash64(F.col(f"{c}_line_id")), F.lit(salts)).cast("int"))
        ).otherwise(F.sequence(F.lit(0), F.lit(salts - 1)))
        sides.append(rows.withColumn("_salt", F.explode(spread)).drop("_salted"))
    hot_pairs = reduce(lambda left, right: left.join(right, [*PAIR_KEYS, "_salt"]), sides).drop("_salt")
    return cold.unionByName(hot_pairs).unionByName(unkeyed, allowMissingColumns=True)


def category_outer_join(paired: DataFrame) -> DataFrame:
    return paired.select(
        "release_label", KEY, *[F.col(f"{c}_line_id").cast("bigint").alias(f"{c}_line_id") for c in CATEGORIES]
    )


def raw_release_rows(paired: DataFrame) -> DataFrame:
    """The 25-column raw release table: key, geography, measures A-Z, release label.

    A measure that no usable file resolved is a typed NULL column, never absent.
    """
    present = paired.columns
    cols = [
        F.col("release_label").alias(RELEASE) if name == RELEASE else _typed(name, present)
        for name in RAW_COLUMNS
    ]
    return paired.select(*cols)


def split_attributes(narrow: DataFrame, measures: list[str]) -> tuple[DataFrame, DataFrame]:
    """The professions lines as two tables with the key in both: geography labels, and measures.

    Both read the stored line table, each only its own columns; the extract lines are read once.
    """
    lines = narrow.where(F.col("category") == GEOGRAPHY_CATEGORY)
    return lines.select(*PAIR_KEYS, "line_id", *GEOGRAPHY), lines.select(*PAIR_KEYS, "line_id", *measures)


def attach_attributes(rows: DataFrame, attributes: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``rows`` with all ``attributes`` rows that have the same ``keys``.

    A row with k matches comes k times, repeated attribute rows included; one without a match, or with
    a NULL among its keys, comes once with NULL attributes. Rows with a NULL key join on a hash of
    themselves, so that they spread over all partitions, and never match.
    """
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    own = [F.coalesce(F.when(whole, F.col(k)), F.concat(F.lit("\u0000"), F.xxhash64(*rows.columns).cast("string"))).alias(f"_{k}") for k in keys]
    named = attributes.where(whole).withColumnsRenamed({k: f"_{k}" for k in keys})
    return rows.select("*", *own).join(named, [f"_{k}" for k in keys], "left").drop(*[f"_{k}" for k in keys])


def county_lookup(area_codes: DataFrame) -> DataFrame:
    """County rows of the gazetteer: code, name and state, as stored. Repeats are kept."""
    return area_codes.where(F.col("summary_level") == COUNTY_LEVEL).select(
        F.col("county_fips_code").alias(KEY),
        F.col("area_name").alias("county_name"),
        F.col("state_fips_code"),
    )


def attach_counties(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of panel rows to county rows on the zero-padded panel key.

    A row matching k county rows gives k rows; an unmatched or NULL-key row keeps NULL name and
    state. The join strategy is Spark's: the lookup is broadcast when its measured size allows,
    otherwise both sides shuffle on the code and adaptive execution splits a hot code. A NULL
    key joins on a hash of its row instead, so NULL-key rows spread over all partitions rather
    than hashing to one; the residual ``key IS NOT NULL`` keeps them from ever matching.
    """
    names = lookup.select(F.col(KEY).alias("_code"), "county_name", "state_fips_code")
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[panel[c] for c in panel.columns]).cast("string"))
    code = F.coalesce(pad_code(panel[KEY]), spread)
    joined = panel.join(names, (code == names["_code"]) & panel[KEY].isNotNull(), "left")
    return joined.drop("_code")


CATEGORY_OUTER_JOIN_SQL = over_layers("SELECT release_label, fips_st_cnty, hp_line_id, hf_line_id, pop_line_id FROM paired")
RAW_RELEASE_SQL = over_layers("SELECT * FROM raw_release")
COUNTY_LOOKUP_SQL = (
    "SELECT county_fips_code AS fips_st_cnty, area_name AS county_name, state_fips_code "
    "FROM area_codes WHERE summary_level = '050'"
)
