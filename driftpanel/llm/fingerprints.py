"""Fingerprints under which texts with a small edit distance agree in most places.

A text is embedded by a random walk: step j writes the current character and moves on by one
if the shared random function of step j says so for that character. Two walks that drift
apart at an edit meet again soon after, so the edit distance of the texts turns into a Hamming
distance of what the walks wrote. A fingerprint samples four bits at each of ``SLOTS`` steps;
a slot's step depends on the length alone and seldom changes when the length changes a little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.llm.components import pair_blocks
from driftpanel.session import stage

SLOTS = 128
# Slots of one band: documents that agree in a whole band are compared. With 18 bands of 7, that
# finds 92 % of the pairs that agree in three quarters of their slots.
BAND_DIGITS = 7
# Bands shared by more fingerprints than FEW are compared as blocks of about BLOCK.
FEW, BLOCK = 20, 2_000
SIMILAR = 0.75
GROUP_CHARACTERS = 5_000_000
STEPS_TOGETHER = 4096
# The random moves repeat after so many steps.
PERIOD = 1 << 20
SEED = 29


@lru_cache(maxsize=64)
def _moves(block: int) -> np.ndarray:
    """For each step of a block and each character class whether the walk moves on: 1 MB."""
    return np.random.default_rng([SEED, block]).integers(0, 2, (STEPS_TOGETHER, 256), np.int64).astype(np.uint8)


@lru_cache(maxsize=1)
def _samples(steps: int) -> dict[int, list[int]]:
    """Steps that slots sample: of all steps up to any length, a slot's last is uniform."""
    found: dict[int, list[int]] = {}
    for slot in range(SLOTS):
        chance = np.random.default_rng([SEED, 1, slot])
        step = 0
        while step < steps:
            found.setdefault(step, []).append(slot)
            step = max(step + 1, int((step + 1) / max(chance.random(), 1e-12)))
    return found


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` four-bit digits per text, all texts walked side by side."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    # Each text is followed by as many zeros, so a walk of twice its length stays inside.
    starts = np.concatenate([[0], np.cumsum(2 * lengths[order] + 1)])
    classes = np.zeros(starts[-1], np.uint8)
    for at, i in zip(starts.tolist(), order.tolist(), strict=False):
        codes = np.frombuffer(texts[i].encode("utf-32-le"), "<u4")
        classes[at : at + len(codes)] = 1 + (codes * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(255)
    digits = np.random.default_rng([SEED, 2]).integers(0, 16, 256, np.uint8)
    steps = 2 * lengths[order] + 1
    longest = int(steps[0]) if len(steps) else 0
    samples = _samples(1 << max(20, longest.bit_length()))
    walking = len(steps) - np.searchsorted(steps[::-1], np.arange(longest), side="right")
    at = starts[:-1].copy()
    out = np.zeros((len(texts), SLOTS), np.uint8)
    for first in range(0, longest, STEPS_TOGETHER):
        moves = _moves(first % PERIOD // STEPS_TOGETHER)
        for step, active in enumerate(walking[first : first + STEPS_TOGETHER].tolist()):
            here = at[:active]
            seen = classes.take(here)
            if (slots := samples.get(first + step)) is not None:
                out[:active, slots] = digits[seen][:, None]
            here += moves[step].take(seen)
    back = np.empty_like(out)
    back[order] = out
    return back


def _hex(digits: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in digits[:, ::2] << 4 | digits[:, 1::2]]


def likeness(left: Column, right: Column) -> Column:
    """Share of slots in which two fingerprints (hexadecimal) agree."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        one, two = (np.frombuffer("".join(x.to_pylist()).encode(), np.uint8).reshape(-1, SLOTS) for x in (a, b))
        return pa.array((one == two).mean(axis=1))

    return compare(left, right)


def _pairs_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Consecutive documents in bounded lists; each list starts with the last of the one before."""
    ids: list[int] = []
    texts: list[str] = []
    held = 0
    for batch in batches:
        for key, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids.append(key.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held > GROUP_CHARACTERS and len(ids) > 1:
                yield ids, texts
                ids, texts, held = ids[-1:], texts[-1:], len(texts[-1])
    if ids:
        yield ids, texts


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    size = len(text) // 3
    return text[: len(text) - size] + following[:size]


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list[int], texts: list[str], following: list[str]) -> dict[str, list]:
    """Result columns for ``texts``, each with the text that follows it."""
    changed = [edited(a, b) for a, b in zip(texts, following, strict=True)]
    every = fingerprints([*texts, following[-1], *changed])
    own, new = every[: len(texts) + 1], every[len(texts) + 1 :]
    return {
        "doc_id": ids, "n_chars": list(map(len, texts)),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": _hex(own[:-1]), "edited_fingerprint": _hex(new),
        "near_edited": (own[:-1] == new).mean(axis=1).tolist(), "near_next": (own[:-1] == own[1:]).mean(axis=1).tolist(),
    }


def neighbour_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint of every text and of its edited form, with the next document's for contrast.

    Documents follow each other by descending doc_id; after the last comes the first. NULL
    texts count as empty, and a single document follows itself. Likenesses lie between 0 and 1
    and are 1 for equal texts. An empty table gives no rows.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for ids, texts in _pairs_in_order(batches):
            first = first or (ids[0], texts[0])
            last = ids[-1], texts[-1]
            if len(ids) > 1:
                found = _compare(ids[:-1], texts[:-1], texts[1:])
                yield pa.RecordBatch.from_pydict(found | {"text": [None] * len(ids[:-1]), "edge": [None] * len(ids[:-1])}, schema)
        if first is not None:
            # The last document needs the first one of the next partition.
            rows = {name: [None, None] for name in schema.names}
            rows |= {"doc_id": [first[0], last[0]], "text": [first[1], last[1]], "edge": [0, 1]}
            yield pa.RecordBatch.from_pydict(rows, schema)

    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32()}
    layout = COMPARED + ", text string, edge int"
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in layout.split(", "))])
    ordered = documents.select("doc_id", "text").repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"))
    walked = stage(ordered.mapInArrow(walk, layout), "fingerprints")
    edges = walked.where("edge is not null").select("doc_id", "text", "edge")
    # Two rows per partition: the next row after a partition's last document.
    along = Window.orderBy(F.desc("doc_id"), "edge")
    wrapped = edges.withColumn("following", F.coalesce(F.lead("text").over(along), F.first("text").over(along))).where("edge = 1")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _compare([row["doc_id"]], [row["text"]], [row["following"]])
                yield pa.RecordBatch.from_pydict(found, pa.schema(list(schema)[: len(found)]))

    return walked.where("edge is null").drop("text", "edge").union(wrapped.mapInArrow(close, COMPARED))


def _first_alike(table: pa.Table) -> pa.Table:
    """For the fingerprints of one group the smallest node before each that is alike."""
    table = table.sort_by("node")
    nodes = table.column("node").to_numpy()
    codes = np.frombuffer("".join(table.column("fingerprint").to_pylist()).encode(), np.uint8).reshape(-1, SLOTS)
    digits = np.where(codes < 58, codes - 48, codes - 87)
    # One column per slot and digit: products count the slots that agree.
    marks = np.zeros((len(nodes), SLOTS, 16), np.float32)
    np.put_along_axis(marks, digits[:, :, None].astype(np.int64), 1, axis=2)
    marks = marks.reshape(len(nodes), -1)
    own, near = [], []
    for start in range(0, len(nodes), 1000):
        alike = np.tril(marks[start : start + 1000] @ marks.T >= SIMILAR * SLOTS, start - 1)
        found = np.flatnonzero(alike.any(axis=1))
        own.append(nodes[start + found])
        near.append(nodes[alike[found].argmax(axis=1)])
    return pa.table({"node": np.concatenate(own), "near": np.concatenate(near)})


def near_document(prints: DataFrame) -> DataFrame:
    """``prints`` with ``near_doc``: the smallest doc_id before its own found to be alike, or NULL.

    All documents that agree in one band of slots are compared, equal fingerprints once, and
    count as alike from ``SIMILAR`` on.
    """
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    bands = [F.struct(F.lit(i).alias("band"), F.substring("fingerprint", i * BAND_DIGITS + 1, BAND_DIGITS).alias("digits")) for i in range(SLOTS // BAND_DIGITS)]
    banded = classes.select("node", F.explode(F.array(*bands)).alias("b")).select("node", F.xxhash64("b.band", "b.digits").alias("key"))
    sizes = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(banded.join(sizes, "key"), "fingerprint-bands")
    few = shared.where(F.col("n") <= FEW).select("key", "node")
    pairs = few.join(few.select("key", F.col("node").alias("near")), "key").where("near < node").select("node", "near").distinct()
    sides = pairs.join(classes, "node").join(classes.select(F.col("node").alias("near"), F.col("fingerprint").alias("other")), "near")
    alike = sides.where(likeness(F.col("fingerprint"), F.col("other")) >= SIMILAR).select("node", "near")
    many = pair_blocks(shared.where(F.col("n") > FEW).join(classes, "node").select("key", "node", "fingerprint"), ["key"], "node", BLOCK)
    alike = alike.union(many.groupBy("key", "first", "second").applyInArrow(_first_alike, "node long, near long"))
    nearest = classes.join(alike.groupBy("node").agg(F.min("near").alias("near")), "node", "left")
    own = F.when(F.col("doc_id") != F.col("node"), F.col("node"))
    return prints.join(nearest, "fingerprint").withColumn("near_doc", F.least(own, "near")).select(*prints.columns, "near_doc")


def document_fingerprints(documents: DataFrame) -> DataFrame:
    return near_document(stage(neighbour_fingerprints(documents), "document-fingerprints"))
