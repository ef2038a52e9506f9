"""A trie of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Its digest is a hash chain over those turns, so
equal beginnings have equal digests and texts are read once. Nodes are counted by digest. Sums
over subtrees are taken in shards of conversations: a shard lists its distinct prefix digests,
gives each a slot of its own by a minimal perfect hash, scatters the nodes' values into flat arrays
and adds them up through an array of parent slots, deepest nodes first. Each node's value is given to
one conversation alone, so the shards' sums can be added, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.llm.crowds import attach
from driftpanel.llm.hashing import mix
from driftpanel.session import stage

DIGEST_BYTES = 16
TRIE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class NodeTable:
    """Slots 0 to n - 1 for n distinct digests, by a minimal perfect hash.

    Every level hashes the digests left over to places; those alone at their place stay there, the
    others go on to the next level. A slot is the number of taken places before one's own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        taken, rest = 0, digests
        while len(rest):
            places = self._places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            rest = rest[~alone[places]]
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, open_rows = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, ranks) in enumerate(self.levels):
            places = self._places(digests[open_rows], level, len(alone))
            here = alone[places]
            slots[open_rows[here]] = ranks[places[here]]
            open_rows = open_rows[~here]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest, checked against the digest that owns it."""
        slots = self._slots(digests)
        if not (self.digests[slots] == digests).all():
            raise ValueError("two digests share a slot")
        return slots


def subtree_sums(paths: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of root-to-end ``paths`` and their values summed over each subtree.

    ``paths`` holds the digests (two 64-bit numbers each) of one path after the other, each
    beginning at the root; ``values`` has a row of numbers for every entry.
    """
    distinct = np.unique(paths, axis=0)
    table = NodeTable(distinct)
    slots = table.slots(paths)
    depths = np.arange(len(paths)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    totals = np.zeros((len(distinct), values.shape[1]), np.int64)
    np.add.at(totals, slots, values)
    parent, depth = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
    depth[slots] = depths
    parent[slots[1:]] = np.where(depths[1:] > 0, slots[:-1], -1)
    order = np.argsort(-depth, kind="stable")
    levels = np.flatnonzero(np.diff(depth[order])) + 1
    for level in np.split(order, levels):
        if depth[level[0]] > 0:
            np.add.at(totals, parent[level], totals[level])
    return table.digests, totals


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Per conversation the digests of its beginnings, root first, and the length of each last turn.

    Needs a unique conv_id and ``turns``, an array of (role, text); NULL counts as empty
    everywhere. Lengths are in code points.
    """
    turns = F.coalesce("turns", F.expr("CAST(array() AS array<struct<role: string, text: string>>)"))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digests = F.transform(turns, lambda t: F.unhex(F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"), 256)))
    sizes = F.transform(turns, lambda t: F.length(text(t)).cast("long"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch.column("path").to_pylist():
                path = [bytes(DIGEST_BYTES)]
                for turn in turns:
                    path.append(hashlib.sha256(path[-1] + turn).digest()[:DIGEST_BYTES])
                paths.append(path)
            columns = [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), batch.column("sizes")]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "sizes"])

    short = conversations.select("conv_id", digests.alias("path"), F.concat(F.array(F.lit(0).cast("long")), sizes).alias("sizes"))
    return short.mapInArrow(chain, "conv_id long, path array<binary>, sizes array<long>")


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations with the same turns: ascending, joined by commas.

    Ids of one ``end`` are joined piecewise by many tasks; a last one hashes those pieces in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined: dict[bytes, list[int]] = {}
            for end, own in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                joined.setdefault(end, []).append(own)
            texts = [",".join(map(str, ids)) for ids in joined.values()]
            yield pa.RecordBatch.from_pydict({"end": list(joined), "first": [ids[0] for ids in joined.values()], "ids": texts}, ids_schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done: dict[bytes, str] = {}
            for end, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if end == current:
                    running.update(b"," + ids.encode())
                    continue
                if running is not None:
                    done[current] = running.hexdigest()
                current, running = end, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"digest": list(done), "ends_sha256": list(done.values())}, done_schema)
        if running is not None:
            yield pa.RecordBatch.from_pydict({"digest": [current], "ends_sha256": [running.hexdigest()]}, done_schema)

    ids_schema = pa.schema([("end", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    done_schema = pa.schema([("digest", pa.binary()), ("ends_sha256", pa.string())])
    ends = paths.select(F.element_at("path", -1).alias("end"), "conv_id").repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
    pieces = ends.mapInArrow(join, "end binary, first long, ids string")
    return pieces.repartition("end").sortWithinPartitions("end", "first").mapInArrow(digest, "digest binary, ends_sha256 string")


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of each batch of conversations, which own the last nodes of their paths."""
    for batch in batches:
        if not batch.num_rows:
            continue
        path, owned = batch.column("path"), batch.column("owned")
        lengths = pa.compute.list_value_length(path).to_numpy()
        paths = np.frombuffer(b"".join(path.flatten().to_pylist()), np.uint64).reshape(-1, 2)
        values = np.zeros((len(paths), 3), np.int64)
        counts = pa.compute.list_value_length(owned).to_numpy()
        ends = np.cumsum(lengths)
        places = np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
        nodes = owned.flatten()
        values[places, 0] = nodes.field("leaf").to_numpy()
        values[places, 1] = nodes.field("saved").to_numpy()
        # A node is a child of the entry before it in the path.
        below = places[places > np.repeat(ends - lengths, counts)]
        digests, totals = subtree_sums(paths, lengths, values)
        children = pa.array([row.tobytes() for row in paths[below - 1]], pa.binary())
        sums = pa.array([row.tobytes() for row in digests], pa.binary())
        none = np.zeros(len(below), np.int64)
        yield pa.RecordBatch.from_pydict({"digest": sums, "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1], "n_children": np.zeros(len(sums), np.int64)})
        yield pa.RecordBatch.from_pydict({"digest": children, "n_leaves": none, "saved_tokens": none, "n_children": none + 1})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, the empty one included, as a node.

    ``conversations`` as for ``conversation_paths``. Per node: ``conv_id``, the smallest of its
    ``n_convs`` members; depth; the parent's conv_id (NULL for the root); children; childless nodes
    in its subtree, itself included; ``saved_tokens``, the characters that its subtree's members need
    not repeat; and ``ends_sha256`` of the members that have no further turn. A conversation
    without turns is a member of the root alone. An empty table gives no nodes.
    """
    paths = stage(conversation_paths(conversations), "conversation-paths")
    # Conversations with the same turns go on as one, the smallest, with their number.
    least = F.min(F.struct("conv_id", "path", "sizes"))
    classes = stage(paths.groupBy(F.element_at("path", -1).alias("end")).agg(least.alias("c"), F.count("*").alias("copies")), "conversation-classes")
    steps = F.arrays_zip("c.path", "c.sizes")
    entries = classes.select("end", "copies", "c.conv_id", F.posexplode(steps).alias("depth", "step"), "c.path")
    entries = entries.select(
        F.col("step.path").alias("digest"), F.get("path", F.col("depth") - 1).alias("parent"), F.col("depth").cast("long").alias("depth"),
        "conv_id", "copies", F.col("step.sizes").alias("size"), F.when(F.col("step.path") == F.col("end"), F.col("copies")).otherwise(0).alias("ending"),
    )
    nodes = entries.groupBy("digest", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), F.sum("ending").alias("ending")
    )
    nodes = stage(nodes, "trie-nodes")
    # The nodes whose smallest member is a conversation are the last ones of its path.
    own = F.struct("depth", (F.col("ending") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    owned = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("owned"))
    shards = classes.select("c.conv_id", "c.path").join(owned, "conv_id").select("path", "owned")
    sums = shards.mapInArrow(_shard_sums, "digest binary, n_leaves long, saved_tokens long, n_children long").groupBy("digest").agg(
        *[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children")]
    )
    none = hashlib.sha256(b"").hexdigest()
    full = nodes.join(sums, "digest").join(end_digests(paths), "digest", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
    full = stage(full, "trie-sums")
    parents = full.where("n_children > 0").select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("crowd"))
    placed = attach(full, parents, "parent", F.col("crowd"), full.count())
    return placed.select(*(c.split()[0] for c in TRIE.split(", ")))
