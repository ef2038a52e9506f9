"""Byte-level BPE texts as words and pieces, with the ids of frequent words remembered.

A text is cut before every space that precedes a printing character. Such a cut never falls
inside a piece of the vocabulary's split pattern, so words can be encoded one by one; a word
met before costs one dictionary lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import regex

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = re.compile(r" (?:\s|\Z)")
BEFORE_WORD = re.compile(r"(?= \S)")
# Words and pieces remembered by one worker: up to some 80 MB.
REMEMBERED = 250_000
# Texts are handled in groups of about so many characters.
GROUP_CHARACTERS = 1_500_000


def words(text: str) -> list[str]:
    """``text`` cut before each space that a printing character follows."""
    if "\0" in text or SPACES.search(text):
        return BEFORE_WORD.split(text)
    return text.replace(" ", "\0 ").split("\0")


def text_groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts in lists of bounded length (a longer text comes alone)."""
    group: list[str] = []
    held = 0
    for text in texts:
        if group and held + len(text) > GROUP_CHARACTERS:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids; ``encode_pieces`` does so for new pieces."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], special: dict[str, int]):
        self.encode_pieces = encode_pieces
        self.special = {text: code.to_bytes(4, "little") for text, code in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        cut = [PIECE.findall(word) for word in new]
        unseen = [piece for piece in set(chain.from_iterable(cut)) if piece not in self.pieces]
        self.pieces.update(zip(unseen, self.encode_pieces(unseen), strict=True))
        code = self.pieces.__getitem__
        self.words.update((word, b"".join(map(code, parts))) for word, parts in zip(new, cut, strict=True))

    def _forget(self) -> None:
        """Keep the words met first: frequent ones are met early."""
        if len(self.words) > REMEMBERED:
            self.words = dict(islice(self.words.items(), REMEMBERED // 2))
        if len(self.pieces) > REMEMBERED:
            self.pieces = dict(islice(self.pieces.items(), REMEMBERED // 2))

    def _plain(self, texts: list[str]) -> list[bytes]:
        cut = [words(text) for text in texts]
        if new := [word for word in set(chain.from_iterable(cut)) if word not in self.words]:
            self._learn(new)
        code = self.words.__getitem__
        out = [b"".join(map(code, parts)) for parts in cut]
        self._forget()
        return out

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text; special tokens written in a text get their own id."""
        for group in text_groups(texts):
            if self.special_pattern is None or not any(s in text for text in group for s in self.special):
                yield from self._plain(group)
                continue
            for text in group:
                parts = self.special_pattern.split(text)
                parts[::2] = self._plain(parts[::2])
                yield b"".join(self.special[p] if isinstance(p, str) else p for p in parts)
