"""Hashes of many spans of text at once, from running sums over its bytes."""

from __future__ import annotations

import numpy as np

from driftpanel.llm.workers import remembered_alone

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
WORD_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


@remembered_alone
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, 2**bits of each."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; different numbers stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``data`` (bytes); equal spans have equal hashes."""
    up, down = _powers(max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def join_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, a space after each, and where each text starts (and the end)."""
    raw = [text.encode() for text in texts]
    starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return np.frombuffer(b" ".join([*raw, b""]), np.uint8), starts


def shingle_sets(texts: list[str], size: int, bits: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of up to 65,536 texts: number of the text and hash, in order.

    Words lie between ASCII white space, A-Z counting as a-z. A text with fewer words than
    ``size`` has them all as one shingle; one without words has none.
    """
    data, starts = join_texts(texts)
    data = LOWER[data]
    space = SPACES[data]
    begins = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    words = span_hashes(data, begins, ends)
    owner = np.searchsorted(starts, begins, side="right") - 1
    counts = np.bincount(owner, minlength=len(texts))
    last = np.cumsum(counts)
    whole = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :]) if len(owner) >= size else np.zeros(0, np.int64)
    found = np.zeros(len(whole), np.uint64)
    for k in range(size):
        found += mix(words[whole + k] + np.uint64(k)) * WORD_FACTORS[k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    rest = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        rest[has] += mix(words[(last - counts)[short[has]] + k] + np.uint64(k)) * WORD_FACTORS[k]
    hashes = np.concatenate([mix(found), mix(rest + np.uint64(size))]) >> np.uint64(64 - bits)
    owners = np.concatenate([owner[whole], short]).astype(np.uint64)
    keys = np.unique(owners << np.uint64(bits) | hashes)
    return (keys >> np.uint64(bits)).astype(np.int64), keys & np.uint64((1 << bits) - 1)
