"""Near-duplicate vectors by a forest of random projection trees.

Every tree halves the vectors again and again at the median of a random direction; vectors
close to a cut go to both sides. A cut evades a crowd of near copies, and a node that is little
but such a crowd stays whole. Only vectors that share a leaf are compared, and each pair
counts in the first leaf it shares, so nothing is compared twice and no pair is written out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from driftpanel.llm.components import components, local_components, pair_blocks
from driftpanel.session import stage

SIMILAR = 0.98
TREES = 8
# Vectors go to both sides of a cut when within this part of the node's spread.
SPILL = 0.1
# No cut has more than this part of the node's vectors so close to it.
CROWD = 0.25
LEAF = 250
# Trees are fitted on at most so many vectors, with at least so many for each leaf.
SAMPLE, SAMPLE_LEAF = 20_000, 8
# Rows of a leaf that meet in one task are at most twice this many.
BLOCK = 2_000
PAIRS_TOGETHER = 20_000


@dataclass
class Forest:
    """Directions by tree and depth; cuts and spill widths by tree and node."""

    directions: np.ndarray
    cuts: np.ndarray
    widths: np.ndarray

    def leaves(self, vector_parts: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of each place that unit vectors have in a tree."""
        depth = self.directions.shape[1]
        row, node = np.arange(len(vector_parts)), np.ones(len(vector_parts), np.int64)
        for level in range(depth):
            offset = (vector_parts @ self.directions[tree, level])[row] - self.cuts[tree, node]
            left, right = offset <= self.widths[tree, node], offset > -self.widths[tree, node]
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node


def _cut(along: np.ndarray, least: float) -> tuple[float, float]:
    """Cut and spill width for a node's places along a direction; an infinite cut parts nothing.

    The cut is the median, or if that is crowded the least crowded place of the middle.
    """
    places, width = np.sort(along), max(SPILL * along.std(), least)
    size = len(places)
    middle = places[int(0.3 * size) : int(0.7 * size) + 1]
    for cuts in (np.array([np.median(places)]), middle):
        crowd = np.searchsorted(places, cuts + width, side="right") - np.searchsorted(places, cuts - width)
        best = int(crowd.argmin())
        if crowd[best] <= max(1, CROWD * size):
            return float(cuts[best]), width
    return np.inf, 0.0


def fit_forest(sample: np.ndarray, count: int) -> Forest:
    """A forest for ``count`` vectors, its cuts taken from a sample of them (unit vectors)."""
    leaves = max(1.0, min(count / LEAF, len(sample) / SAMPLE_LEAF))
    depth = int(np.log2(leaves))
    directions = np.random.default_rng(53).normal(size=(TREES, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    # Similar vectors lie about twice this far apart along a random direction.
    least = np.sqrt((2 - 2 * SIMILAR) / sample.shape[1]) / 2
    cuts, widths = np.zeros((TREES, 2 << depth)), np.zeros((TREES, 2 << depth))
    for tree in range(TREES):
        held = {1: np.arange(len(sample))}
        for level in range(depth):
            along = sample @ directions[tree, level]
            below = {}
            for node, rows in held.items():
                if len(rows):
                    cuts[tree, node], widths[tree, node] = _cut(along[rows], least)
                below[2 * node] = rows[along[rows] <= cuts[tree, node]]
                below[2 * node + 1] = rows[along[rows] > cuts[tree, node]]
            held = below
    return Forest(directions, cuts, widths)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shared_links(units: np.ndarray, leaves: np.ndarray, here: int, side: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar vectors that meet in leaf ``here`` first (of two sides, if given).

    ``leaves`` lists each vector's leaves, filled up with -1.
    """
    left, right = [], []
    for start in range(0, len(units), 1000):
        near = units[start : start + 1000] @ units.T >= SIMILAR
        i, j = np.nonzero(near)
        i += start
        ok = i < j
        if side is not None:
            ok &= side[i] != side[j]
        i, j = i[ok], j[ok]
        for at in range(0, len(i), PAIRS_TOGETHER):
            a, b = i[at : at + PAIRS_TOGETHER], j[at : at + PAIRS_TOGETHER]
            earlier = np.where(leaves < here, leaves, -1)
            one, two = earlier[a][:, :, None], earlier[b][:, None, :]
            new = ~((one == two) & (one >= 0)).any(axis=(1, 2))
            left.append(a[new])
            right.append(b[new])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def vector_links(vectors: DataFrame, group: str = "label") -> DataFrame:
    """Links between near-duplicate vectors of the same ``group``: partners and component.

    Needs a unique vec_id and embedding. Vectors that are NULL, all zero or hold NULL or
    non-finite components, and rows whose group is NULL, link with nothing. Vectors of
    different length are never alike. Equal vectors always link. An empty table gives no rows.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(group).isNotNull() & finite & F.exists(numbers, lambda x: x != 0))
    narrow = usable.select("vec_id", F.col(group).alias("label"), F.size("embedding").alias("length"), "embedding")
    # Equal vectors form a class; only one of each class is compared.
    classes = narrow.groupBy("label", "length", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = stage(classes, "vector-classes")
    members = stage(narrow.join(classes, ["label", "length", "embedding"]).select("vec_id", "node", "copies"), "vector-members")
    results = [
        _class_links(classes.where(F.col("length") == r["length"]), r["n"])
        for r in classes.groupBy("length").agg(F.count("*").alias("n")).collect()
    ]
    links = vectors.select("vec_id")
    if not results:
        return links.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = results[0]
    for other in results[1:]:
        found = found.union(other)
    found = stage(found, "vector-links")
    partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "linked")
    placed = members.join(partners, "node", "left").join(roots, "node", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.coalesce("linked", "node").alias("component_id")
    )
    return links.join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _class_links(classes: DataFrame, count: int) -> DataFrame:
    """(node, partners, root) for classes of one vector length; a node may have several rows."""
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toArrow().column("embedding").combine_chunks()
    packed = pickle.dumps(fit_forest(_unit(_matrix(sample)), count))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = pickle.loads(packed)
        for batch in batches:
            if batch.num_rows:
                units, base = _unit(_matrix(batch.column("embedding"))), forest.cuts.shape[1]
                found = [(row, node + tree * base) for tree in range(TREES) for row, node in [forest.leaves(units, tree)]]
                row, leaf = np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])
                order = np.lexsort((leaf, row))
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(units)))]).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))
                columns = {name: batch.column(name) for name in ("node", "label", "copies", "embedding")}
                yield pa.RecordBatch.from_pydict(columns | {"leaves": leaves})

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        lists = table.column("leaves").to_pylist()
        leaves = np.full((len(lists), max(map(len, lists))), -1)
        for i, own in enumerate(lists):
            leaves[i, : len(own)] = own
        apart = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        units = _unit(_matrix(table.column("embedding").chunk(0)))
        a, b = shared_links(units, leaves, table.column("leaf")[0].as_py(), table.column("block").to_numpy() if apart else None)
        partners = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        linked = np.flatnonzero(partners)
        root = nodes[local_components(len(nodes), a, b)]
        return pa.table({"node": nodes[linked], "partners": partners[linked].astype(np.int64), "root": root[linked]})

    schema = classes.select("node", "label", "copies", "embedding").schema.add("leaves", ArrayType(LongType()))
    placed = stage(classes.mapInArrow(place, schema), "vector-leaves")
    met = pair_blocks(placed.withColumn("leaf", F.explode("leaves")), ["leaf", "label"], "node", BLOCK)
    return met.groupBy("leaf", "label", "first", "second").applyInArrow(compare, "node long, partners long, root long")
