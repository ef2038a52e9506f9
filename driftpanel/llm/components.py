"""Connected components of a graph given as pairs, across tasks and within one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.session import stage


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Edges only ever shrink towards stars, so
    the number of steps grows with the logarithm of the longest path.
    """
    links = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = stage(small.select("l.a", "l.b").where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``count`` nodes over the pairs given."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        np.minimum.at(after, label[left], least)
        np.minimum.at(after, label[right], least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def pair_blocks(rows: DataFrame, group: list[str], key: str, most: int) -> DataFrame:
    """Split groups of over ``most`` rows into blocks so that every two blocks meet in one task.

    Adds ``block`` (the row's own) and ``first``, ``second`` (the blocks that meet). A group of
    at most ``most`` rows is one block that meets itself; no pair of rows is lost, and none of
    two different blocks meets twice.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    owned = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    met = owned.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).drop("other", "blocks")
