"""Remove passages that an earlier document has, by content-defined chunks.

A gear hash rolls over each text's bytes, and a chunk ends where the hash of the bytes just
read says so. The same passage is therefore cut at the same places wherever it stands, and
text inserted before it moves nothing. Documents are compared by runs of chunks: from each chunk
on, as many as make a passage. A run is a repeat when a document of smaller doc_id has its digest,
and repeats that lie alike in the same document make a longer passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftpanel.llm.hashing import join_texts, span_hashes
from driftpanel.llm.pieces import text_groups

GEAR = np.random.default_rng(41).integers(0, 1 << 16, 256, np.uint16)
# A chunk ends where these bits of the 16-bit hash are 0 (every 16 bytes) but not too early.
END_BITS = np.uint16(0xF000)
LEAST_CHUNK = 24
# Runs of chunks have at least so many bytes: what is shorter is a phrase, not a passage.
LEAST_PASSAGE = 100
# A column on the way to the worker, named so that it meets none of the table's own.
REPEATS = "repeated runs of chunks"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """hash[i] = 2 * hash[i - 1] + gear[data[i]], modulo 2**16, for all places at once."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint16(step))
    return hashes


def chunk_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks end in texts that begin at ``starts``; every text ends a chunk.

    A chunk never ends within a character.
    """
    ends = np.flatnonzero(gear_hashes(data) & END_BITS == 0) + 1
    ends = ends[(ends < len(data)) & (data[np.minimum(ends, len(data) - 1)] & 0xC0 != 0x80)]
    # The text's own end is its last byte, before the space that separates texts.
    texts = set((starts[1:] - 1).tolist())
    found, last = [], 0
    for end in np.union1d(ends, starts[1:] - 1).tolist():
        if end in texts:
            found.append(end)
            last = end + 1
        elif end - last >= LEAST_CHUNK:
            found.append(end)
            last = end
    return np.array(found, np.int64)


def chunk_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text of every shortest run of chunks with ``LEAST_PASSAGE`` bytes or more.

    One run begins at each chunk; one more ends with the text, where none does yet.
    """
    ends = chunk_ends(data, starts)
    owner = np.searchsorted(starts, ends, side="right") - 1
    begins = np.maximum(np.concatenate([[0], ends[:-1]]), starts[owner])
    real = ends > begins
    ends, begins, owner = ends[real], begins[real], owner[real]
    if not len(ends):
        return begins, ends, owner
    until = np.minimum(np.searchsorted(ends, begins + LEAST_PASSAGE), len(ends) - 1)
    whole = (owner[until] == owner) & (ends[until] - begins >= LEAST_PASSAGE)
    last = np.flatnonzero(np.append(owner[1:] != owner[:-1], True))
    first = np.searchsorted(begins, ends[last] - LEAST_PASSAGE, side="right") - 1
    tail = (first >= 0) & (owner[first] == owner[last]) & (until[first] != last)
    return (
        np.concatenate([begins[whole], begins[first[tail]]]),
        np.concatenate([ends[until[whole]], ends[last[tail]]]),
        np.concatenate([owner[whole], owner[last[tail]]]),
    )


def text_runs(documents: DataFrame) -> DataFrame:
    """Runs of chunks of every text: doc_id, place and size in bytes, and digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            first = 0
            for texts in text_groups(t.as_py() or "" for t in batch.column("text")):
                data, starts = join_texts(texts)
                begins, ends, owner = chunk_runs(data, starts)
                columns = [
                    pa.array(ids[first + owner], pa.int64()), pa.array((begins - starts[owner]).astype(np.int32)),
                    pa.array((ends - begins).astype(np.int32)), pa.array(span_hashes(data, begins, ends).view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "size", "digest"])
                first += len(texts)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, place int, size int, digest long")


def repeated_passages_of(repeats: list[dict]) -> list[tuple[int, int, int]]:
    """Start, end and holder of each passage, from a text's repeated runs.

    Runs join where the holder has them at the same distance, so it has every passage whole.
    Passages of different holders may overlap.
    """
    found: list[tuple[int, int, int]] = []
    latest: dict[tuple[int, int], int] = {}
    for r in sorted(repeats, key=lambda r: (r["place"], r["size"])):
        alike = (r["holder"], r["held_at"] - r["place"])
        start, end = r["place"], r["place"] + r["size"]
        at = latest.get(alike)
        if at is not None and start <= found[at][1]:
            found[at] = (found[at][0], max(end, found[at][1]), r["holder"])
        else:
            latest[alike] = len(found)
            found.append((start, end, r["holder"]))
    return found


def without(text: str, passages: list[tuple[int, int, int]]) -> tuple[str, int]:
    """``text`` without the bytes of ``passages`` (by ascending start), and how many those are."""
    raw, kept, at, removed = text.encode(), [], 0, 0
    for start, end, _ in passages:
        if end > at:
            kept.append(raw[at : max(at, start)])
            removed += end - max(at, start)
            at = end
    return b"".join([*kept, raw[at:]]).decode(), removed


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with passages removed that a document of smaller doc_id has.

    Needs a unique doc_id and text. Adds ``n_removed`` (bytes), ``removed`` (the passages'
    places in the old text, in bytes; each stands whole in an earlier document) and ``first_docs`` (who keeps them); columns of these
    names are replaced. Of equal texts the smallest doc_id keeps its text and the others get
    an empty one, unless they are shorter than a passage. What a text repeats of itself stays.
    NULL texts stay NULL, and an empty table gives no rows.
    """
    runs = text_runs(documents)
    heads = runs.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    heads = heads.where("first.doc_id != last").select("digest", F.col("first.doc_id").alias("holder"), F.col("first.place").alias("held_at"))
    later = runs.join(heads, "digest").where("doc_id != holder")
    repeats = later.groupBy("doc_id").agg(F.collect_list(F.struct("place", "size", "holder", "held_at")).alias(REPEATS))
    kept = [c for c in documents.columns if c not in ("n_removed", "removed", "first_docs")]
    rows = documents.select(*kept).join(repeats, "doc_id", "left").select(*kept, REPEATS)
    layout = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, places, holders = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column(REPEATS), strict=True):
                spans = repeated_passages_of(found.as_py()) if found.is_valid else []
                rest, size = without(text.as_py(), spans) if spans else (text.as_py(), 0)
                texts.append(rest)
                sizes.append(size)
                places.append([{"start": a, "end": b} for a, b, _ in spans])
                holders.append(sorted({holder for _, _, holder in spans}))
            columns = {name: batch.column(name) for name in batch.schema.names if name != REPEATS}
            columns |= {"text": pa.array(texts, pa.string()), "n_removed": pa.array(sizes, pa.int64())}
            columns |= {"removed": pa.array(places, layout), "first_docs": pa.array(holders, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    added = "n_removed long, removed array<struct<start: int, end: int>>, first_docs array<long>"
    plain = rows.drop(REPEATS).schema
    for field in StructType.fromDDL(added).fields:
        plain = plain.add(field)
    return rows.mapInArrow(remove, plain)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document the text without repeated passages, and what was removed."""
    return remove_repeats(documents.select("doc_id", "text"))
