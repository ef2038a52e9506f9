"""Toxicity of texts: a support vector machine on a gapped-subsequence kernel of words.

Two words are as alike as the three-character subsequences they share, where characters may
lie apart at a price; an insult with other endings or inserted characters stays close to the
plain one. Landmarks are words typical of toxic training texts, and words of other texts that
look like them. A text is described by its closest word to each landmark, mapped by Nyström's
method into the space the machine works in.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftpanel.llm.pieces import text_groups
from driftpanel.llm.workers import remembered_alone

# The classifier learns from at most so many toxic and as many other labelled documents.
TRAINING_ROWS = 1_000
LANDMARKS = 96
# Characters of a subsequence lie within SPAN positions; each skipped one costs the factor GAP.
SPAN, GAP = 5, 0.5
SHAPES = [(a, b, GAP ** (b - 2)) for a, b in combinations(range(1, SPAN), 2)]
LONGEST_WORD = 24
# Less alike than this counts as not alike: chance overlaps of ordinary words.
LEAST_ALIKE = 0.5
TOXIC = 0.3
# Landmarks of one part: so many forms of toxic texts and so many of others, to tell them apart.
FORMS, CONTRASTS = 4, 3
# Parts that settle no further toxic text give landmarks when at least so sure a sign.
SURE = 0.8
CODES = 1 << 22
REMEMBERED = 150_000
LETTERS = re.compile(r"[\W_]+")


def plain_words(text: str) -> list[str]:
    """Words of a text in lower case."""
    return text.lower().split()


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word's subsequences, one row per word, and the weight of each column.

    A word starts with a marker, so its beginning counts more. ``CODES`` fills short rows.
    """
    marked = ["^" + word for word in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    width = int(sizes.max(initial=1)) + SPAN
    letters = np.zeros((len(marked), width), np.uint64)
    letters[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")
    one, two, three = (letters * np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    starts = width - SPAN
    codes = [
        np.where(letters[:, b : b + starts] > 0, (one[:, :starts] + two[:, a : a + starts] + three[:, b : b + starts]) >> np.uint64(42), np.uint64(CODES))
        for a, b, _ in SHAPES
    ]
    return np.concatenate(codes, axis=1).astype(np.int64), np.repeat([weight for _, _, weight in SHAPES], starts)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of each distinct subsequence of the words."""
    code, weight = _codes(words)
    owner, column = np.nonzero(code < CODES)
    keys, at = np.unique(owner * CODES + code[owner, column], return_inverse=True)
    return keys // CODES, keys % CODES, np.bincount(at, weights=weight[column], minlength=len(keys))


class Landmarks:
    """Kernel values between words and a fixed set of words, between 0 and 1."""

    def __init__(self, words: list[str]):
        self.words = words
        owner, code, weight = subsequences(words)
        norms = np.sqrt(np.bincount(owner, weight**2, len(words)))
        # Subsequences in order of code, with the landmarks that have each and its weight there.
        order = np.argsort(code, kind="stable")
        self.known, self.starts, self.holders = np.unique(code[order], return_index=True, return_counts=True)
        self.landmark, self.weight = owner[order], (weight / norms[owner])[order]
        self.is_known = np.zeros(CODES + 1, bool)
        self.is_known[self.known] = True

    def touched(self, words: list[str]) -> np.ndarray:
        """Which words have enough subsequences of any landmark to be alike to one."""
        code, weight = _codes(words)
        squares = weight**2
        return self.is_known[code] @ squares >= LEAST_ALIKE**2 * ((code < CODES) @ squares) + 1e-9

    def alike(self, words: list[str]) -> np.ndarray:
        owner, code, weight = subsequences(words)
        norms = np.sqrt(np.bincount(owner, weight**2, len(words)))
        hit = self.is_known[code]
        at = np.searchsorted(self.known, code[hit])
        times = self.holders[at]
        entry = np.repeat(self.starts[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        cell = np.repeat(owner[hit], times) * len(self.words) + self.landmark[entry]
        shared = np.bincount(cell, np.repeat(weight[hit], times) * self.weight[entry], len(words) * len(self.words))
        return shared.reshape(len(words), len(self.words)) / np.maximum(norms, 1e-9)[:, None]


class TextKernel:
    """Kernel values between texts and landmarks: those of a text's closest words."""

    def __init__(self, words: list[str]):
        self.landmarks = Landmarks(words)
        self.rows = [np.zeros(len(words))]
        self.row_of: dict[str, int] = {}

    def _learn(self, new: list[str]) -> None:
        """Remember the new words' rows; a long word counts as its overlapping parts."""
        parts = []
        for i, word in enumerate(new):
            letters = LETTERS.sub("", word)
            for at in range(0, max(1, len(letters) - LONGEST_WORD // 2), LONGEST_WORD // 2):
                parts.append((letters[at : at + LONGEST_WORD], i))
        self.row_of.update(dict.fromkeys(new, 0))
        parts.sort(key=lambda part: len(part[0]))
        for first in range(0, len(parts), 10_000):
            some = parts[first : first + 10_000]
            some = [some[i] for i in np.flatnonzero(self.landmarks.touched([part for part, _ in some]))]
            values = self.landmarks.alike([part for part, _ in some])
            values[values < LEAST_ALIKE] = 0
            for i in np.flatnonzero(values.any(axis=1)).tolist():
                word = new[some[i][1]]
                if self.row_of[word]:
                    self.rows[self.row_of[word]] = np.maximum(self.rows[self.row_of[word]], values[i])
                else:
                    self.row_of[word] = len(self.rows)
                    self.rows.append(values[i])

    def describe(self, texts: list[list[str]]) -> np.ndarray:
        """One row per text, given as its words."""
        distinct = [set(words) for words in texts]
        wanted = set().union(*distinct)
        if any(word not in self.row_of for word in wanted):
            if len(self.row_of) + len(wanted) > REMEMBERED:
                self.rows, self.row_of = self.rows[:1], {}
            self._learn([word for word in wanted if word not in self.row_of])
        out = np.zeros((len(texts), len(self.landmarks.words)))
        for i, words in enumerate(distinct):
            if rows := set(map(self.row_of.__getitem__, words)) - {0}:
                out[i] = np.max([self.rows[r] for r in rows], axis=0)
        return out


@dataclass
class Model:
    """Landmark words and what turns a text's kernel values into a score."""

    words: list[str]
    weights: np.ndarray
    offset: float

    def scores(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(described @ self.weights + self.offset, -30, 30)))


def _parts(word: str) -> list[str]:
    """Beginnings of a word, marked, and its inner runs of five letters."""
    return [*("^" + word[:n] for n in range(3, 7)), *(word[a : a + 5] for a in range(1, len(word) - 4))]


def _surely_toxic(found: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Lower bound of the share of toxic texts (Wilson, 95 %); 0 for what just one of them has."""
    n = np.maximum(found + others, 1e-9)
    share = found / n
    bound = (share + 1.92 / n - 1.96 * np.sqrt(share * (1 - share) / n + 0.96 / n**2)) / (1 + 3.84 / n)
    return np.where(found > 1, bound, 0.0)


def _with_part(part: str, toxic: Counter[str], others: Counter[str]) -> list[str]:
    """Common words of toxic texts with a part, unlike each other, and common ones of other texts."""

    def common(counts: Counter[str], most: int) -> list[str]:
        words = [w for w in counts if (w.startswith(part[1:]) if part[0] == "^" else part in w[1:])]
        return sorted(words, key=lambda w: (-counts[w], w))[:most]

    words = common(toxic, 200)
    close = Landmarks(words).alike(words)
    free = np.ones(len(words), bool)
    chosen: list[str] = []
    for i in range(len(words)):
        if free[i] and len(chosen) < FORMS:
            chosen.append(words[i])
            free &= close[i] < 0.7
    stem = part.removeprefix("^")
    return chosen + sorted((w for w in others if stem in w), key=lambda w: (-others[w], w))[:CONTRASTS]


def typical_words(texts: list[set[str]], toxic: np.ndarray, most: int) -> list[str]:
    """Words with a part that toxic texts have more often than others, for every toxic text.

    The surest part comes first; texts that have it are settled, and the next part is judged by
    the toxic texts left, so an insult of a small group counts as much as one of a large group.
    This ends when no part is typical of the texts left. Up to ``most`` words, further parts
    that are sure signs among all toxic texts follow. Both kinds of text weigh the same.
    """
    number: dict[str, int] = {}
    held = {
        i: np.array([number.setdefault(part, len(number)) for part in sorted({part for word in texts[i] for part in _parts(word)})], np.int32)
        for i in np.flatnonzero(toxic).tolist()
    }
    clean = np.flatnonzero(~toxic).tolist()
    others = np.zeros(len(number))
    for i in clean:
        others[list({number[part] for word in texts[i] for part in _parts(word) if part in number})] += 1
    toxic_words, other_words = Counter(w for i in held for w in texts[i]), Counter(w for i in clean for w in texts[i])
    names, free = list(number), np.ones(len(number), bool)
    chosen: dict[str, None] = {}
    for settle, least in ((True, 0.5), (False, SURE)):
        left = dict(held)
        while left and (settle or len(chosen) < most):
            found = np.bincount(np.concatenate(list(left.values())), minlength=len(number))
            sure = _surely_toxic(found, others * len(left) / max(1, len(clean))) * free
            best = int(sure.argmax()) if len(sure) else 0
            if not len(sure) or sure[best] <= least:
                break
            words = _with_part(names[best], toxic_words, other_words)
            chosen.update(dict.fromkeys(words))
            # Other parts of these words tell nothing new.
            free[[number[part] for word in words for part in _parts(word) if part in number]] = False
            if settle:
                left = {i: own for i, own in left.items() if best not in own}
    return list(chosen)


def train(texts: list[list[str]], toxic: np.ndarray) -> Model:
    """Fit the machine by its squared hinge loss, then a logistic curve to its margins.

    Without toxic or without other texts every text scores the share of toxic ones.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    constant = Model(["^"], np.zeros(1), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    if share in (0.0, 1.0):
        return constant
    letters = [{w for word in words if (w := LETTERS.sub("", word)[:LONGEST_WORD])} for words in texts]
    words = typical_words(letters, toxic, LANDMARKS)
    if not words:
        return constant
    values, vectors = np.linalg.eigh(Landmarks(words).alike(words))
    kept = values > 1e-6
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    points = np.column_stack([TextKernel(words).describe(texts) @ nystroem, np.ones(len(texts))])
    side = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 0.5 / share, 0.5 / (1 - share))
    weights = np.zeros(points.shape[1])
    ridge = np.eye(len(weights))
    for _ in range(30):
        inside = side * (points @ weights) < 1
        x = points[inside] * cost[inside, None]
        weights = np.linalg.solve(points[inside].T @ x + ridge, x.T @ side[inside])
    margins = np.column_stack([points @ weights, np.ones(len(texts))])
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(margins @ curve, -30, 30)))
        slope = margins.T @ (toxic - p) - 0.01 * curve
        curve += np.linalg.solve((margins * (p * (1 - p))[:, None]).T @ margins + 0.01 * np.eye(2), slope)
    return Model(words, nystroem @ weights[:-1] * curve[0], float(weights[-1] * curve[0] + curve[1]))


def held_out(key: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from a bounded sample of labelled documents, whole texts, none of them held out."""
    usable = labels.where(~held_out(F.col("doc_id"))).where("toxic in (0, 1)").select("doc_id", "toxic")
    by_hash = F.xxhash64("doc_id")
    sample = usable.where("toxic = 1").orderBy(by_hash, "doc_id").limit(TRAINING_ROWS)
    sample = sample.union(usable.where("toxic = 0").orderBy(by_hash, "doc_id").limit(TRAINING_ROWS))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [" ".join(sorted(set(plain_words(t.as_py() or "")))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(words, pa.string())], ["doc_id", "toxic", "words"])

    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    rows = sorted(chosen.mapInArrow(split, "doc_id long, toxic int, words string").collect())
    return train([r["words"].split() for r in rows], np.array([r["toxic"] == 1 for r in rows], bool))


@remembered_alone
def _worker_model(packed: bytes) -> tuple[Model, TextKernel]:
    model = pickle.loads(packed)
    return model, TextKernel(model.words)


def toxicity(text: Column, model: Model) -> Column:
    """Score of each whole text, from 0 to 1; NULL counts as an empty text."""
    packed = pickle.dumps(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted, kernel = _worker_model(packed)
        groups = text_groups(t.as_py() or "" for t in texts)
        found = [fitted.scores(kernel.describe([plain_words(t) for t in group])) for group in groups]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(text)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of ``TOXIC`` on."""
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), fit(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
