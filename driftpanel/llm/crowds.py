"""Joins for large tables: with a few keys that hold most rows, or with few rows that match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more than this part of all rows are crowded, so there are at most as many as its inverse.
CROWDED_SHARE = 1 / 1000
LEAST_CROWD = 10_000


def attach(rows: DataFrame, facts: DataFrame, key: str, crowd: Column, n_rows: int) -> DataFrame:
    """Left join of ``rows`` with ``facts`` on ``key``, where NULL equals NULL.

    ``facts`` has each key once, and ``crowd`` is the number of rows that have it. The facts of
    crowded keys, of which there are at most a thousand, are broadcast; all others are shuffled.
    """
    limit = max(LEAST_CROWD, int(n_rows * CROWDED_SHARE))
    facts = facts.withColumnRenamed(key, "fact_key")
    same = F.col(key).eqNullSafe(F.col("fact_key"))
    crowded = F.broadcast(facts.where(crowd > limit))
    together = rows.join(crowded, same)
    apart = rows.join(crowded, same, "left_anti").join(facts.where(crowd <= limit), same, "left")
    return together.unionByName(apart).drop("fact_key")


# Size of the filter that ``among`` broadcasts: 16 MB, in rows of 4 KB.
FILTER_BITS = 1 << 27


def among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is in ``keys``, without shuffling most of the others.

    One bit for the hash of each key makes a filter of fixed size, which drops nearly all other
    rows where they are read. The more keys there are, the more rows it lets through to the exact
    join that follows.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = keys.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
    likely = rows.join(F.broadcast(bits), (bucket == F.col("bucket")) & is_set, "left_semi")
    return likely.join(keys, key, "left_semi")
