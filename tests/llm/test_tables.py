"""Operators over whole tables: shards, mix, passages, near copies, vectors and the pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

import corpus_pipeline
from driftpanel.llm import jaccard_join, mixing, passages, sharding, vectors
from driftpanel.llm.crowds import among


def some_words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def test_shards_have_even_bytes_and_gapless_slots(corpus):
    rng = random.Random(1)
    docs = corpus([None, "", *("x" * rng.randint(0, 300) for _ in range(600)), *["same text"] * 300])
    got = sharding.document_shards(docs, 7).collect()
    assert len(got) == 902
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 316
    for s in range(7):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.document_shards(corpus([]), 7).count() == 0


def test_equal_texts_and_repeated_ids_are_dealt_evenly(spark):
    """A third of the rows have no doc_id, some ids repeat, and all texts are equal."""
    rows = [(None if i % 3 == 0 else i - i % 50 // 49, "one text", "en") for i in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sharding.document_shards(docs).collect()
    counts = [0] * 40
    for r in got:
        counts[r.shard] += 1
    assert len(got) == 40_000 and len({(r.shard, r.slot) for r in got}) == 40_000
    assert max(counts) <= 1010 and min(counts) >= 990
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)


def test_mix_reaches_targets_without_passing_the_cap(spark, corpus):
    docs = corpus(["w " * (i % 9) for i in range(3000)] + [None])
    got = mixing.document_mix(docs).collect()
    assert sorted(got) == sorted(mixing.document_mix(docs).collect())
    total = sum(r.size for r in got)
    by_source = {r.source_size: r.target for r in got}
    assert abs(sum(by_source.values()) - 1.5 * total) < 1e-6 * total
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    for source, target in by_source.items():
        taken = sum(r.taken for r in got if r.source_size == source)
        assert target <= 2 * source + 1e-6 and abs(taken - target) < 0.1 * target
    assert mixing.document_mix(corpus([])).count() == 0


def test_targets_are_shared_again_above_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # By hand: a and c stop at 20 and 0; the other 2995 go 1 : 3, where the NULL source stops at 2000.
    assert got["a"] == 20 and got["c"] == 0 and got[None] == 2000 and abs(got["b"] - 995) < 1e-6


def test_passages_go_from_later_documents_only(corpus):
    rng = random.Random(2)
    passage = " ".join(some_words(rng, 60))
    plain = [" ".join(some_words(rng, 80)) for _ in range(4)]
    texts = [plain[0] + " " + passage + " " + plain[1], "é " + plain[2] + " " + passage, plain[3], None, "", plain[3], "short", "short", "la " * 200]
    got = {r.doc_id: r for r in passages.repeated_passages(corpus(texts)).collect()}
    assert [got[i].text for i in (0, 2, 3, 4, 6, 7, 8)] == [texts[i] for i in (0, 2, 3, 4, 6, 7, 8)]
    assert got[5].text == "" and got[5].first_docs == [2]
    assert got[1].first_docs == [0] and got[1].n_removed > len(passage) / 2 and got[1].text.startswith("é " + plain[2])
    assert passages.repeated_passages(corpus([])).count() == 0


def test_removed_passages_stand_whole_in_an_earlier_document(spark, corpus):
    """Texts put together from parts of each other, so that neighbouring parts have different holders."""
    rng = random.Random(12)
    parts = [" ".join(some_words(rng, rng.choice([6, 12, 40]))) for _ in range(60)]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(200)]
    got = sorted(passages.remove_repeats(corpus(texts).withColumnRenamed("lang", "repeats")).collect(), key=lambda r: r.doc_id)
    assert sum(len(r.removed) for r in got) > 100 and {r.repeats for r in got} == {"en"}
    for r in got:
        raw = texts[r.doc_id].encode()
        gone = set()
        for start, end in r.removed:
            assert end - start >= passages.LEAST_PASSAGE
            assert any(raw[start:end].decode() in texts[d] for d in r.first_docs if d < r.doc_id)
            gone.update(range(start, end))
        assert r.n_removed == len(gone) and r.text.encode() == bytes(c for i, c in enumerate(raw) if i not in gone)


def test_rows_among_keys_are_found_by_filter_and_join(spark):
    rows = spark.range(-3000, 3000).selectExpr("if(id = 7, null, id) as k", "id as v")
    keys = spark.range(-9000, 9000, 7).selectExpr("id as k").union(spark.createDataFrame([(None,)], "k long"))
    wanted = [v for v in range(-3000, 3000) if v % 7 == (-9000) % 7 and v != 7]
    assert sorted(r.v for r in among(rows, keys, "k").collect()) == wanted


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


def test_packed_shingles_name_each_document_once():
    """Random hashes, a few of them in every set: packed to little more than four bytes each."""
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 48, 20, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, rng.integers(0, 1 << 48, 980, dtype=np.uint64)])) for _ in range(50)]
    sets[7] = sets[4]
    rows = []
    for first in (0, 25):
        some = sets[first : first + 25]
        owner = np.repeat(np.arange(25), [len(s) for s in some])
        rows.append(jaccard_join.pack_parts(np.arange(first, first + 25), owner, np.concatenate(some), 16))
    assert sum(r.nbytes for r in rows) < 6 * sum(map(len, sets))
    table = pa.Table.from_batches(rows)
    found = {i: [0, 0] for i in range(50)}
    for part in range(16):
        for r in jaccard_join.count_part(table.filter(pc.equal(table["part"], part))).to_pylist():
            found[r["doc_id"]][0] += r["n_shingles"]
            found[r["doc_id"]][1] += r["n_shared"]
    assert found == {i: [len(s), len(s) if i in (4, 7) else 20] for i, s in enumerate(sets)}


def test_near_copies_match_brute_force(corpus):
    rng = random.Random(4)
    texts = [None, "", " \t", "one two", "One TWO", "one two three"]
    for _ in range(12):
        words = some_words(rng, rng.randint(5, 120))
        for _ in range(12):
            words = [w if rng.random() > 0.02 else "new" for w in words]
            texts.append(" ".join(words))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(corpus(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts)
    assert jaccard_join.near_copies(corpus([])).count() == 0


def test_links_across_sides_only():
    sets = [np.arange(20, dtype=np.uint64) + np.uint64(k) for k in (0, 1, 2)]
    assert len(jaccard_join.spanning_links(sets)) == 2
    assert jaccard_join.spanning_links(sets, np.array([0, 0, 0])) == []


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(300, 16))
    points = np.concatenate([points, points[:200] + rng.normal(size=(200, 16)) * 0.1, points[:20]]).astype(np.float32)
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, points[0].tolist(), None), (904, [None] * 16, 0), (905, [1.0], 0)]
    got = {r.vec_id: r for r in vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.98) & (np.arange(len(points))[:, None] % 2 == np.arange(len(points)) % 2)
    expected = links.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(points))])
    assert (found <= expected).all() and found.sum() >= 0.98 * expected.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906)) and len(got) == len(rows)


def test_near_copies_meet_when_a_third_of_all_vectors_are_alike():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(20_000, 64))
    points[:6_600] = points[0] + 0.12 * rng.normal(size=(6_600, 64))
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    forest, some = vectors.fit_forest(units, 1_000_000), units[:400]
    met = np.zeros((400, 400), bool)
    for tree in range(vectors.TREES):
        row, leaf = forest.leaves(some, tree)
        for own in np.unique(leaf):
            met[np.ix_(row[leaf == own], row[leaf == own])] = True
    similar = some @ some.T >= vectors.SIMILAR
    assert similar.mean() > 0.5 and met[similar].mean() >= 0.99
    # Vectors that are unlike each other are still parted.
    _, leaf = forest.leaves(units[10_000:], 0)
    assert np.bincount(leaf).max() < 1_000


def test_pipeline_keeps_clean_documents_and_columns(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for _, function in corpus_pipeline.STAGES[:-1]:
        assert function(spark, docs, sample_dir).columns == docs.columns
    result = corpus_pipeline.run(spark, sample_dir)
    assert result.where("not decodes").count() == 0 and result.count() > 100
