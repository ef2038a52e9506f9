"""Packing documents into training sequences of one length, with little room left over.

Only documents longer than a sequence are cut. Pieces are placed longest first, each into an
open sequence that has room for it, namely where the sum of squares of the counts of open
sequences per remaining gap becomes smallest. This keeps gaps of all sizes at hand, so that short
pieces fill them to the end. Groups of many sequences are packed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.llm.bpe import read_definition
from driftpanel.llm.word_codes import text_slices, word_codes
from driftpanel.session import stage

SEQUENCE = 2048
# Sequences filled by one task. Each group leaves at most a few sequences partly empty.
SEQUENCES_TOGETHER = 8_000


def document_pieces(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """Token ids of every document and ``end_id``, cut only where longer than ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and ``ids``
    (little-endian 32-bit numbers). A NULL or empty text has the end id alone. An empty table
    gives no rows.
    """
    definition = read_definition(vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                ids, counts = word_codes(definition).encode(batch.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[owner] - start, capacity)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                content = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), content],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; no sequence holds more than ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Open sequences by gap. Full ones don't count: half less than none makes the change in the
    # sum of squares the same expression for them.
    counts = np.zeros(capacity + 1)
    counts[0] = -0.5
    opened = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        here = counts[size:]
        change = np.where(here > 0, counts[: capacity + 1 - size] - here, np.inf)
        best = int(change.argmin())
        if change[best] < np.inf:
            gap = size + best
            own = waiting[gap].pop()
            counts[gap] -= 1
        else:
            gap, own = capacity, opened
            opened += 1
        sequence[at], offset[at] = own, capacity - gap
        if left := gap - size:
            waiting[left].append(own)
            counts[left] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they go to and their ``offset`` there.

    Needs doc_id, piece and ``length`` (1 to ``capacity``); other columns stay as they are, but for the
    two new names. Offsets have no gaps. Pieces are dealt to groups by a hash, so every group
    has short pieces for its gaps.
    """
    rows = stage(pieces.drop("sequence_id", "offset"), "pieces")
    total = rows.agg(F.sum("length")).first()[0] or 0
    groups = max(1, total // (capacity * SEQUENCES_TOGETHER))
    names = rows.columns

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = fill_sequences(table.column("length").to_numpy(), capacity)
        group = table.column("packing_group")[0].as_py()
        return table.select(names).append_column("sequence_id", pa.array(group << 32 | sequence)).append_column("offset", pa.array(offset))

    dealt = rows.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(place, rows.schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Where every piece of every document goes, with the CRC-32 of its ids."""
    pieces = document_pieces(documents, vocabulary_path).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", "ids_crc32"))


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``ids`` of all pieces of a sequence, in order.

    Takes what ``pack_pieces`` makes of ``document_pieces``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
