"""Documents whose word shingles overlap: an exact Jaccard join through R-trees of counts.

Shingles are hashed into groups; a document is the point of its counts per group. Two sets
share at most the sum of the smaller counts, so a tree node whose largest counts leave too
little room holds no partner. Pairs that survive are verified on the shingles themselves.

What brings documents into one tree loses no pair either:

1. At a similarity of s a document shares at least the part s of its shingles with its
   partner. Most documents don't share that much with all others together and drop out;
   then those that did so only through equal copies.
2. Among the rest, two partners have a shingle in common within the rarest part 1 - s of
   each. Documents connected by such shingles form a cell, and a cell has a tree. Passages
   that many documents share are common and so connect nothing.

A tree looks only for links that join separate components, so a large group of near copies
costs about one verified link for each document. Larger cells are split into blocks, and
every two blocks meet in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.llm.components import components, pair_blocks
from driftpanel.llm.crowds import among
from driftpanel.llm.hashing import shingle_sets
from driftpanel.llm.pieces import text_groups
from driftpanel.session import stage

SHINGLE = 5
# Similarity in percent.
SIMILAR = 75
HASH_BITS = 48
# Groups that shingles are counted in, and entries of a tree node.
GROUPS, FANOUT = 256, 32
# Rows of a cell that meet in one task are at most twice this many.
BLOCK = 2_000
VERIFIED_TOGETHER = 64
# Shingles of about so many bytes of text are counted together in one worker's memory.
PART_BYTES = 32_000_000


def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, and owner and hash of their shingles, for bounded parts of a batch."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    at = 0
    for texts in text_groups(t.as_py() or "" for t in batch.column("text")):
        owner, hashes = shingle_sets(texts, SHINGLE, HASH_BITS)
        yield ids[at : at + len(texts)], owner, hashes
        at += len(texts)


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same from packed sets."""
    sets = [np.frombuffer(packed, "<u8") for packed in batch.column("shingles").to_pylist()]
    for first in range(0, len(sets), 1_000):
        some = sets[first : first + 1_000]
        ids = batch.column("doc_id").slice(first, len(some)).to_numpy(zero_copy_only=False)
        yield ids, np.repeat(np.arange(len(some)), list(map(len, some))), np.concatenate(some)


def pack_parts(ids: np.ndarray, owner: np.ndarray, hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Shingles of some documents, a row for each of ``parts`` ranges of their hash.

    ``owner`` ascends. A document's shingles follow each other in a row, so its id is there once, with
    their number in ``held``. Shingles that several of the documents have come last, without an owner.
    """
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    repeats = np.concatenate([[False], ranked[1:] == ranked[:-1]])[: len(ranked)]
    shared = np.zeros(len(hashes), bool)
    shared[order] = repeats | np.concatenate([repeats[1:], [False]])[: len(ranked)]
    sizes = np.bincount(owner, minlength=len(ids))
    known = np.bincount(owner[shared], minlength=len(ids))
    common = ranked[repeats & ~np.concatenate([[False], repeats[:-1]])[: len(ranked)]]
    sent = np.concatenate([hashes[~shared], common])
    holder = np.concatenate([owner[~shared], np.full(len(common), len(ids))])
    part = (sent * np.uint64(parts) >> np.uint64(HASH_BITS)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, holder = part[order], holder[order]
    low = (sent & np.uint64(0xFFFFFFFF)).astype("<u4")[order]
    starts = np.flatnonzero(np.concatenate([[True], (holder[1:] != holder[:-1]) | (part[1:] != part[:-1])])[: len(sent)])
    held = np.diff(np.append(starts, len(sent))).astype("<u4")
    holders, owned = np.append(ids, 0).astype("<i8")[holder[starts]], holder[starts] < len(ids)
    cuts = np.searchsorted(part, np.arange(parts + 1))
    runs = np.searchsorted(part[starts], np.arange(parts + 1))
    home = int(ids[0]) % parts
    filled = [p for p in range(parts) if cuts[p] < cuts[p + 1] or p == home]
    here = [p == home for p in filled]
    return pa.RecordBatch.from_pydict({
        "part": pa.array(filled, pa.int32()),
        "hashes": [low[cuts[p] : cuts[p + 1]].tobytes() for p in filled],
        "holders": [holders[runs[p] : runs[p + 1]].tobytes() for p in filled],
        "held": [held[runs[p] : runs[p + 1]].tobytes() for p in filled],
        "owned": [owned[runs[p] : runs[p + 1]].tobytes() for p in filled],
        "doc_ids": [ids.astype("<i8").tobytes() if h else b"" for h in here],
        "sizes": [sizes.astype("<i8").tobytes() if h else b"" for h in here],
        "known": [known.astype("<i8").tobytes() if h else b"" for h in here],
    })


def count_part(table: pa.Table) -> pa.Table:
    """Counts for one range of hashes: per document its shingles, and those that another one has too."""

    def column(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    hashes, held = column("hashes", "<u4"), column("held", "<u4").astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(hashes), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    times = np.add.reduceat(shared, np.cumsum(held) - held, dtype=np.int64) if len(held) else held
    counted = column("owned", bool) & (times > 0)
    found, times = column("holders", "<i8")[counted], times[counted]
    ids = np.concatenate([column("doc_ids", "<i8"), found])
    return pa.table({
        "doc_id": pa.array(ids, pa.int64()),
        "n_shingles": pa.array(np.concatenate([column("sizes", "<i8"), np.zeros(len(found), np.int64)]), pa.int64()),
        "n_shared": pa.array(np.concatenate([column("known", "<i8"), times]), pa.int64()),
    })


def shared_counts(rows: DataFrame, sets: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> DataFrame:
    """Per document the number of its shingles and of those that another document has too.

    ``sets`` reads ids and shingles from a batch of ``rows``, which has them in its last column.

    Shingles travel packed by ranges of their hash. One that several documents of a batch
    have is sent once, without an owner, so a very common one costs an entry per batch.
    """
    size = rows.agg(F.sum(F.octet_length(rows.columns[-1]).cast("long"))).first()[0] or 0
    parts = max(16, size // PART_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, owner, hashes in sets(batch):
                yield pack_parts(ids, owner, hashes, parts)

    packed = rows.mapInArrow(
        pack, "part int, hashes binary, holders binary, held binary, owned binary, doc_ids binary, sizes binary, known binary"
    )
    counted = packed.groupBy("part").applyInArrow(count_part, "doc_id long, n_shingles long, n_shared long")
    return counted.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"), F.sum("n_shared").alias("n_shared"))


def shingle_classes(documents: DataFrame) -> DataFrame:
    """Shingles of each document, packed in ascending order, and a digest that equal sets share."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, owner, hashes in _grouped(batch):
                cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
                sets = [hashes[a:b].astype("<u8").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "digest": digests, "shingles": sets})

    return documents.select("doc_id", "text").mapInArrow(collect, "doc_id long, digest binary, shingles binary")


def cells(sets: DataFrame) -> DataFrame:
    """(node, cell): sets connected by a shingle among the rarest of each.

    ``sets`` has node, shingles and n_shingles. Shingles that no other set has are the rarest
    of all and connect nothing; a set with too many of them is in no cell.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.frombuffer(row["shingles"], "<i8")
                columns = [pa.array(hashes), pa.array(np.full(len(hashes), row["node"])), pa.array(np.full(len(hashes), row["n_shingles"]))]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "node", "n_shingles"])

    tokens = sets.select("node", "shingles", "n_shingles").mapInArrow(unpack, "hash long, node long, n_shingles long")
    shared = tokens.groupBy("hash").agg(F.count("*").alias("n"), F.min("node").alias("head")).where("n > 1")
    held = tokens.join(shared, "hash").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "hash", "head"))).alias("held"))
    rarest = F.floor(F.col("n_shingles") * (100 - SIMILAR) / 100) + 1
    wanted = rarest - (F.col("n_shingles") - F.size("held"))
    keys = held.where(wanted > 0).select("node", F.explode(F.slice("held", F.lit(1), wanted.cast("int"))).alias("key"))
    edges = keys.select(F.col("node").alias("a"), F.col("key.head").alias("b")).where("a != b").distinct()
    return components(edges).select("node", F.col("component").alias("cell"))


class CountTree:
    """A packed R-tree over count vectors; every level keeps the upper corners of its nodes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][1]) > 1:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def search(self, point: np.ndarray, size: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries before ``stop`` that may be similar enough, and how much they can share."""
        at = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[level]
            at = at[at * FANOUT**level < stop]
            room = np.minimum(corners[at], point).sum(axis=1, dtype=np.int64)
            fits = room * (100 + SIMILAR) >= SIMILAR * (size + least[at])
            at, room = at[fits], room[fits]
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[level - 1][1])]
        return at, room


def spanning_links(sets: list[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links of similarity ``SIMILAR`` or more that connect whatever such links connect.

    With ``side``, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[i] for i in order], sizes[order]
    side = None if side is None else side[order]
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = owner * GROUPS + (every % np.uint64(GROUPS)).astype(np.int64)
    points = np.bincount(flat, minlength=len(sets) * GROUPS).reshape(len(sets), GROUPS).astype(np.int32)
    tree = CountTree(points, sizes)
    component = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        near, room = tree.search(points[i], int(sizes[i]), i)
        near = near[np.argsort(-room, kind="stable")]
        if side is not None:
            near = near[side[near] != side[i]]
        while len(near := near[component[near] != component[i]]):
            some, near = near[:VERIFIED_TOGETHER], near[VERIFIED_TOGETHER:]
            joined = np.concatenate([sets[j] for j in some])
            at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
            hits = np.add.reduceat(sets[i][at] == joined, np.concatenate([[0], np.cumsum(sizes[some])[:-1]]), dtype=np.int64)
            for j in some[hits * 100 >= SIMILAR * (sizes[i] + sizes[some] - hits)]:
                if component[j] != component[i]:
                    links.append((int(order[i]), int(order[j])))
                    component[component == component[j]] = component[i]
    return links


def similar_links(sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of each cell."""

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        packed = [np.frombuffer(s, "<u8") for s in table.column("shingles").to_pylist()]
        apart = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        found = spanning_links(packed, table.column("block").to_numpy() if apart else None)
        return pa.table({"a": pa.array([nodes[i] for i, _ in found], pa.int64()), "b": pa.array([nodes[j] for _, j in found], pa.int64())})

    met = pair_blocks(placed, ["cell"], "node", BLOCK).join(sets, "node")
    return met.groupBy("cell", "first", "second").applyInArrow(link, "a long, b long")


def near_copies(documents: DataFrame) -> DataFrame:
    """Per document its number of shingles and the smallest doc_id reachable by links.

    Needs a unique doc_id and text. NULL texts and texts without words have no shingles and
    link with nothing. Equal texts always link. An empty table gives no rows.
    """
    counts = stage(shared_counts(documents.select("doc_id", "text"), _grouped), "shingle-counts")
    enough = f"n_shingles > 0 and n_shared * 100 >= n_shingles * {SIMILAR}"
    suspects = counts.where(enough).select("doc_id")
    sets = stage(shingle_classes(among(documents.select("doc_id", "text"), suspects, "doc_id")), "shingle-sets")
    heads = sets.groupBy("digest").agg(F.min("doc_id").alias("node"))
    classes = stage(sets.select("doc_id", "digest").join(heads, "digest").select("doc_id", "node"), "shingle-classes")
    single = stage(among(sets.select("doc_id", "shingles"), classes.where("doc_id = node").select("doc_id"), "doc_id"), "single-sets")
    suspects = shared_counts(single, _unpacked).where(enough)
    distinct = stage(single.join(suspects, "doc_id").select(F.col("doc_id").alias("node"), "shingles", "n_shingles"), "distinct-sets")
    found = components(similar_links(distinct.select("node", "shingles"), cells(distinct))).withColumnRenamed("component", "linked")
    labels = classes.join(found, "node", "left").select("doc_id", F.coalesce("linked", "node").alias("component_id"))
    return counts.join(labels, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
