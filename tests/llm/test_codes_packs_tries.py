"""Vector codes, sequence packing and the conversation trie against plain versions.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from driftpanel.llm import packing, prefix_trie, vector_codes
from driftpanel.llm.word_codes import SpacedWordCodes, WordCodes

ODD_TEXTS = [
    None, "", " ", "a", "x <|endoftext|> Y", "<|EndOfText|>a <|startoftext|>", "İI ΣΑΣ", "é ́x À", "\x00 \x1c b\x1dc \x85 d\xa0e　f",
    "12 ½², 3.5", "it's I'LL", "日本語 🎉́", "and, so. on", "na" * 3000, "word " * 5000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(vocabulary, texts):
    return [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_codes_match_the_library_and_survive_forgetting(vocabulary, byte_vocabulary, monkeypatch):
    monkeypatch.setattr("driftpanel.llm.word_codes.REMEMBERED", 300)
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice(" \n\t\x85\xa0aéÉ́bc1'sß<|.,Σ한") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    texts += [" ".join(rng.choice(["ab", "é,", "it's", "x.", "x..", "'s,", "1.", "a\nb", "c,\nd", ",", "ab,c", ""]) for _ in range(9)) for _ in range(900)]
    for kind, file in ((WordCodes, vocabulary), (SpacedWordCodes, byte_vocabulary)):
        encoder = kind(Tokenizer.from_file(file))
        for part in (texts[:900], texts[900:], texts[:900]):
            ids, counts = encoder.encode(pa.array(part, pa.string()))
            ends = np.cumsum(counts).tolist()
            assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == library_ids(file, part)


def first_fit(lengths):
    """Sequences that longest-first placement into the first one with room needs."""
    room = []
    for size in sorted(lengths, reverse=True):
        at = next((i for i, left in enumerate(room) if left >= size), len(room))
        room[at:] = [(room[at] if at < len(room) else packing.SEQUENCE) - size, *room[at + 1 :]]
    return len(room)


def test_packed_documents_fill_their_sequences(spark, corpus, vocabulary):
    rng = random.Random(6)
    texts = ODD_TEXTS + ["so it goes on " * rng.randint(0, 400) for _ in range(400)]
    pieces = packing.document_pieces(corpus(texts), vocabulary)
    packed = packing.pack_pieces(pieces)
    got = defaultdict(list)
    for r in packed.collect():
        got[r.sequence_id].append(r)
    whole = {r.sequence_id: r.ids for r in packing.sequence_ids(packed).collect()}
    texts_back = defaultdict(list)
    for number, own in got.items():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= packing.SEQUENCE
        assert whole[number] == b"".join(r.ids for r in own)
        for r in own:
            texts_back[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
    for i, ids in enumerate(library_ids(vocabulary, texts)):
        parts = sorted(texts_back[i])
        assert b"".join(p[3] for p in parts) == np.array([*ids, 0], "<u4").tobytes()
        assert [p[:2] for p in parts] == [(k, 2048 * k) for k in range(len(parts))] and all(p[2] == 2048 for p in parts[:-1])
    assert len(got) <= 1.02 * first_fit(r.length for own in got.values() for r in own)
    digests = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packed_documents(corpus(texts[:20]), vocabulary).collect()}
    assert digests == {(i, p[0]): zlib.crc32(p[3]) for i in range(20) for p in texts_back[i]}
    assert packing.packed_documents(corpus([]), vocabulary).count() == 0


def brute_codes(rows):
    """Codes by plain rounds over all parts; ``rows`` are (vec_id, vector, label) in order."""
    x = np.array([np.floor(1024 * np.array(v, np.float64)) for _, v, _ in rows]).astype(np.int64)
    parts = np.split(x, vector_codes.PARTS, axis=1)
    books = [p[: vector_codes.ENTRIES].copy() for p in parts]
    for turn in range(vector_codes.ROUNDS + 1):
        distances = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books, strict=True)]
        if turn < vector_codes.ROUNDS:
            for p, b, d in zip(parts, books, distances, strict=True):
                for entry in set(d.argmin(axis=1)):
                    b[entry] = p[d.argmin(axis=1) == entry].sum(axis=0) // (d.argmin(axis=1) == entry).sum()
    errors = sum(d.min(axis=1) for d in distances)
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors.tolist(), strict=True):
        by_label[label] += error
    return [(i, "".join(f"{d[k].argmin():02x}" for d in distances), int(errors[k]), by_label[label]) for k, (i, _, label) in enumerate(rows)]


def test_vector_codes_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNED", 100)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(700, 8)).astype(np.float32)
    points[300:500] = points[299]
    rows = [(i, p.tolist(), None if i % 3 == 2 else i % 3) for i, p in enumerate(points)]
    bad = [(-1, None, 0), (-2, [None] * 8, 0), (-3, [float("nan")] * 8, 0), (-4, [float("inf")] * 8, 1)]
    layout = "vec_id long, embedding array<float>, label int"
    got = vector_codes.vector_codes(spark.createDataFrame(rows + bad, layout)).collect()
    assert sorted(tuple(r)[:4] for r in got) == brute_codes(rows)
    assert len({r.codebooks_sha256 for r in got}) == 1
    assert vector_codes.vector_codes(spark.createDataFrame(bad, layout)).count() == 0
    few = vector_codes.vector_codes(spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 0.0, 0.0, 0.0, 0.5], 0), (2, [], 0)], layout))
    assert sorted(r.error for r in few.collect()) == [0, 0, 0]


def brute_trie(conversations):
    members = defaultdict(list)
    for own, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(own)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    ends = {n: ",".join(str(c) for c in own if conversations[c] == n) for n, own in members.items()}
    return Counter(
        (own[0], len(n), members[n[:-1]][0] if n else None, len(own), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, own in members.items()
    )


def test_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("driftpanel.llm.crowds.LEAST_CROWD", 3)
    rng = random.Random(9)
    chats = {i: tuple((rng.choice("ab"), rng.choice(["", "hi", "é🎉"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))) for i in range(-3, 400)}
    chats |= {i: (("a", "hi"), ("b", "same")) for i in range(400, 700)}
    chats[900] = tuple(("a", str(k)) for k in range(300))
    layout = "conv_id long, turns array<struct<role: string, text: string>>"
    table = spark.createDataFrame([(i, list(t)) for i, t in chats.items()], layout)
    assert Counter(tuple(r) for r in prefix_trie.prefix_trie(table).collect()) == brute_trie(chats)
    nulls = spark.createDataFrame([(1, None), (2, [(None, None)]), (3, [("", "")])], layout)
    assert Counter(tuple(r) for r in prefix_trie.prefix_trie(nulls).collect()) == brute_trie({1: (), 2: (("", ""),), 3: (("", ""),)})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], layout)).count() == 0


def test_every_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(10).integers(0, 1 << 63, (5000, 2), np.uint64)
    table = prefix_trie.NodeTable(digests)
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    with pytest.raises(ValueError):
        table.slots(digests + np.uint64(1))
