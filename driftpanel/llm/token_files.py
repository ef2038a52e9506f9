"""Token ids in files that give any token without decoding its neighbours.

A file keeps ids as directly addressable codes: the first level holds the low 8 bits of every
id, the next level the following 8 bits of those ids that need them, and so on. One bit per
entry says whether the id goes on in the next level, and a directory of bit counts finds its
place there. Files hold whole documents in ascending key order, with each document's end.

    magic | head: ids, documents, levels | keys | ends | per level: entries, codes, bits, directory
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.llm.bpe import read_definition
from driftpanel.llm.word_codes import spaced_word_codes, text_slices
from driftpanel.session import new_run_folder, stage

MAGIC = b"IDLEVELS"
HEAD = struct.Struct("<QQQ")
COUNT = struct.Struct("<Q")
# The directory has the number of set bits before every so many entries.
DIRECTORY_STEP = 512
# A file is closed once it holds so many ids; one longer document has a file of its own.
IDS_PER_FILE = 4_000_000


def pack(ids: np.ndarray, keys: list[int], ends: list[int]) -> bytes:
    """File content for ``ids`` (unsigned 32-bit) of documents that end at ``ends``."""
    levels = []
    rest = ids.astype("<u4")
    while not levels or len(rest):
        goes_on = rest > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        counts = np.add.reduceat(goes_on, np.arange(0, len(rest), DIRECTORY_STEP), dtype="<u8") if len(rest) else np.zeros(0, "<u8")
        directory = np.concatenate([np.zeros(1, "<u8"), np.cumsum(counts, dtype="<u8")])
        levels += [COUNT.pack(len(rest)), (rest & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(), directory.tobytes()]
        rest = rest[goes_on] >> 8
    head = HEAD.pack(len(ids), len(keys), len(levels) // 4)
    return b"".join([MAGIC, head, np.array(keys, "<i8").tobytes(), np.array(ends, "<u8").tobytes(), *levels])


class TokenFile:
    """Random access to the ids of one file; reads only the bytes it needs."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        if self._read(0, len(MAGIC)) != MAGIC:
            raise ValueError("not a token file")
        self.size, documents, levels = HEAD.unpack(self._read(len(MAGIC), HEAD.size))
        at = len(MAGIC) + HEAD.size
        self.keys = np.frombuffer(self._read(at, 8 * documents), "<i8")
        self.ends = np.frombuffer(self._read(at + 8 * documents, 8 * documents), "<u8")
        at += 16 * documents
        self.levels: list[tuple[int, int, int]] = []
        for _ in range(levels):
            (entries,) = COUNT.unpack(self._read(at, COUNT.size))
            codes = at + COUNT.size
            bits = codes + entries
            directory = bits + -(-entries // 8)
            self.levels.append((codes, bits, directory))
            at = directory + 8 * (1 + -(-entries // DIRECTORY_STEP))

    def _read(self, at: int, size: int) -> bytes:
        return self.file.read_at(size, at)

    def _flags(self, bits: int, start: int, stop: int) -> np.ndarray:
        """Continuation flags of entries ``start`` to ``stop``."""
        first = start // 8
        packed = np.frombuffer(self._read(bits + first, -(-stop // 8) - first), np.uint8)
        return np.unpackbits(packed, bitorder="little")[start - 8 * first : stop - 8 * first].astype(bool)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions ``start`` to ``stop`` of the file."""
        out = np.zeros(stop - start, "<u4")
        at = np.arange(stop - start)
        for level, (codes, bits, directory) in enumerate(self.levels):
            if start == stop:
                break
            out[at] |= np.frombuffer(self._read(codes + start, stop - start), np.uint8).astype("<u4") << np.uint32(8 * level)
            block = start // DIRECTORY_STEP
            (before,) = COUNT.unpack(self._read(directory + 8 * block, 8))
            flags = self._flags(bits, block * DIRECTORY_STEP, stop)
            here = flags[start - block * DIRECTORY_STEP :]
            start = before + int(flags[: len(flags) - len(here)].sum())
            stop = start + int(here.sum())
            at = at[here]
        return out

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Key, start within the file and ids of each document."""
        start = 0
        for key, end in zip(self.keys.tolist(), self.ends.tolist(), strict=True):
            yield key, start, self.ids(start, end)
            start = end


def write_token_files(documents: DataFrame, vocabulary_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, in ascending doc_id order.

    Returns one row per file: path, first_key, n_ids and start (ids in all files before it).
    NULL texts count as empty, repeated rows are written as often as they come, and an empty
    table gives no file. A task that is run again writes new files; only files of finished
    tasks are listed.
    """
    definition = read_definition(vocabulary_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        keys: list[int] = []
        ends: list[int] = []
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            name = f"{root}/{uuid.uuid4().hex}.ids"
            with store.open_output_stream(name) as out:
                out.write(pack(np.concatenate(held), keys, ends))
            row = pa.RecordBatch.from_pydict({"path": [name], "first_key": pa.array([keys[0]], pa.int64()), "n_ids": pa.array([size], pa.int64())})
            for part in (keys, ends, held):
                part.clear()
            return row

        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            ids, counts = spaced_word_codes(definition).encode(batch.column("text"))
            last = np.cumsum(counts)
            coded = np.split(np.insert(ids, last, end_id), last + np.arange(1, len(last) + 1))
            for key, codes in zip(batch.column("doc_id").to_pylist(), coded[:-1], strict=True):
                if keys and size + len(codes) > IDS_PER_FILE:
                    yield flush()
                    size = 0
                held.append(codes)
                size += len(codes)
                keys.append(key)
                ends.append(size)
        if keys:
            yield flush()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stage(ordered.mapInArrow(write, "path string, first_key long, n_ids long"), "token-files")
    before = Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document its start among all ids, its number of ids and their CRC-32, from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    found = [(key, row["start"] + start, len(ids), zlib.crc32(ids.tobytes())) for key, start, ids in TokenFile(file).documents()]
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Write a document table's ids under the shared folder and describe what the files hold."""
    folder = new_run_folder(documents.sparkSession, "token-ids")
    return read_token_files(write_token_files(documents, vocabulary_path, folder), folder)
