"""Encode and decode texts with a byte-level BPE vocabulary.

Merging one piece keeps a segment tree over its adjacent pairs. A leaf holds the rank of the
pair that starts there, an inner node the smaller of its children, so the root names the
leftmost pair of lowest rank. A merge changes three leaves and the paths above them, and the
piece is done when no leaf holds a known pair. Short pieces are merged many at a time, one
tree per row of an array; a long piece has a tree of its own.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from driftpanel.llm.pieces import PieceEncoder
from driftpanel.llm.workers import remembered_alone

# Pieces of up to so many bytes are merged together, so many at a time: that takes some 20 MB.
SHORT = 32
ROWS_TOGETHER = 8_000
# Documents handed back to Spark at a time.
ROWS_OUT = 1_000
NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes, special tokens and ranked merges of a byte-level BPE file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        codes, characters = parsed["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = [b""] * (1 + max([*codes.values(), *self.special.values()]))
        for token, code in codes.items():
            self.tokens[code] = token.encode() if token in self.special else bytes(map(characters.__getitem__, token))
        for token, code in self.special.items():
            self.tokens[code] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for character, byte in characters.items():
            self.of_byte[byte] = codes[character]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        self.base = len(self.tokens)
        pairs = np.array([codes[a] * self.base + codes[b] for a, b in merges])
        self.merged = np.array([codes[a + b] for a, b in merges])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.rank_of = dict(zip(pairs.tolist(), range(len(merges)), strict=True))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NO_PAIR`` where a side is missing (-1) or nothing merges."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)


def merge_long(piece: bytes, vocabulary: Vocabulary) -> bytes:
    """Ids of one piece of any length, through a segment tree in lists."""
    symbols = vocabulary.of_byte[np.frombuffer(piece, np.uint8)].tolist()
    n, base, ranks, merged = len(symbols), vocabulary.base, vocabulary.rank_of, vocabulary.merged
    width = 1 << max(1, (n - 1).bit_length())
    none = len(merged) * width
    following, previous = [*range(1, n), -1], list(range(-1, n - 1))

    def leaf(i: int) -> int:
        j = following[i]
        rank = ranks.get(symbols[i] * base + symbols[j]) if j >= 0 else None
        return none if rank is None else rank * width + i

    tree = [none] * (2 * width)
    tree[width : width + n] = map(leaf, range(n))
    for i in range(width - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def put(i: int, value: int) -> None:
        i += width
        tree[i] = value
        while i > 1:
            i >>= 1
            least = min(tree[2 * i], tree[2 * i + 1])
            if tree[i] == least:
                break
            tree[i] = least

    while (best := tree[1]) < none:
        rank, i = divmod(best, width)
        j = following[i]
        symbols[i], symbols[j], following[i] = int(merged[rank]), -1, following[j]
        if following[j] >= 0:
            previous[following[j]] = i
        put(j, none)
        put(i, leaf(i))
        if previous[i] >= 0:
            put(previous[i], leaf(previous[i]))
    return np.array([s for s in symbols if s >= 0], "<i4").tobytes()


def merge_short(pieces: list[bytes], width: int, vocabulary: Vocabulary) -> list[bytes]:
    """Ids of pieces of 1 to ``width`` bytes (a power of two): one segment tree per row."""
    rows = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, rows)
    # One more column than a piece can fill: position ``width`` stands for "no neighbour".
    symbols = np.full((rows, width + 1), -1, np.int64)
    symbols[np.arange(width + 1) < lengths[:, None]] = vocabulary.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    following = np.minimum(np.tile(np.arange(1, width + 2), (rows, 1)), width)
    previous = np.tile(np.concatenate([[width], np.arange(width)]), (rows, 1))
    tree = np.full((rows, 2 * width), NO_PAIR)
    place = np.arange(width)

    def leaves(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + at)

    tree[:, width:] = leaves(vocabulary.pair_ranks(symbols[:, :-1], symbols[:, 1:]), place)
    for i in range(width - 1, 0, -1):
        tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])

    def put(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        node = at + width
        tree[row, node] = value
        while node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    row = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(row):
        rank, i = np.divmod(tree[row, 1], width)
        j = following[row, i]
        after, before = following[row, j], previous[row, i]
        symbols[row, i], symbols[row, j] = vocabulary.merged[rank], -1
        following[row, i], previous[row, after] = after, i
        put(row, j, np.full(len(row), NO_PAIR))
        put(row, i, leaves(vocabulary.pair_ranks(symbols[row, i], symbols[row, after]), i))
        has = before < width
        if has.any():
            r, b = row[has], before[has]
            put(r, b, leaves(vocabulary.pair_ranks(symbols[r, b], symbols[r, i[has]]), b))
        row = row[tree[row, 1] != NO_PAIR]
    kept = symbols[:, :width] >= 0
    codes = symbols[:, :width][kept].astype("<i4").tobytes()
    ends = np.cumsum(kept.sum(axis=1)) * 4
    return [codes[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def merge_pieces(pieces: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each piece, in order."""
    raw = [piece.encode() for piece in pieces]
    out: list[bytes] = [b""] * len(raw)
    by_width: dict[int, list[int]] = {}
    for at, piece in enumerate(raw):
        if len(piece) > SHORT:
            out[at] = merge_long(piece, vocabulary)
        else:
            by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(at)
    for width, found in by_width.items():
        for start in range(0, len(found), ROWS_TOGETHER):
            some = found[start : start + ROWS_TOGETHER]
            for at, codes in zip(some, merge_short([raw[i] for i in some], width, vocabulary), strict=True):
                out[at] = codes
    return out


@remembered_alone
def coder_of(definition: str) -> tuple[Vocabulary, PieceEncoder]:
    """The vocabulary and the encoder of this worker, with the words it has met so far."""
    vocabulary = Vocabulary(definition)
    return vocabulary, PieceEncoder(lambda pieces: merge_pieces(pieces, vocabulary), vocabulary.special)


def decode(codes: Iterable[int], vocabulary: Vocabulary) -> str:
    """Text of one document's ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.tokens.__getitem__, codes)).decode("utf-8", "replace")


def read_definition(path: str) -> str:
    """The vocabulary file (a few MB), read once and sent with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``documents`` with ``token_ids``, the ids of the whole text, and ``decoded_text``, the
    text those ids give again. NULL counts as empty.

    Columns of these names are replaced; the others stay as they are.
    """
    definition = read_definition(vocabulary_path)
    rows = documents.drop("token_ids", "decoded_text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = coder_of(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                coded = list(encoder.encode(t.as_py() or "" for t in part.column("text")))
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                texts = pa.array((decode(array("i", c), vocabulary) for c in coded), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, ids, texts], [*part.schema.names, "token_ids", "decoded_text"])

    added = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())]
    return rows.mapInArrow(encode, StructType([*rows.schema.fields, *added]))


def decode_ids(ids: Column, vocabulary_path: str) -> Column:
    """Text of each stored id array; NULL gives an empty text."""
    definition = read_definition(vocabulary_path)

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        vocabulary, _ = coder_of(definition)
        return pa.array((decode(a.values.to_numpy().tolist() if a.is_valid else (), vocabulary) for a in arrays), pa.string())

    return texts(ids)


def token_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and decoded text."""
    coded = encode_documents(documents.select("doc_id", "text"), vocabulary_path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
