"""Token ids of many texts at once, where each distinct word is encoded only once.

A word met before costs one lookup, and ids are gathered for all texts together. ``WordCodes`` is for
vocabularies that ignore case and white space and never merge across it: texts are cut at ASCII
white space. ``SpacedWordCodes`` is for byte-level vocabularies, whose words begin with their space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from driftpanel.llm.bpe import byte_characters
from driftpanel.llm.pieces import BEFORE_WORD
from driftpanel.llm.workers import remembered_alone

# Words remembered by one worker; beyond that the ones used least are dropped.
REMEMBERED = 1_000_000
# Texts are handled in groups of about so many bytes; a longer text comes alone.
GROUP_BYTES = 6_000_000
# A punctuation mark between a letter and white space is a word of its own.
MARK_AFTER_WORD = r"(\pL)([,.;:!?])(\s|$)"
# The same where a cut has been marked before each space.
MARK_BEFORE_CUT = r"(\pL)([,.;:!?](?:\x00|$))"


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` values from ``starts[i]`` on, for every i in turn."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]


class WordCodes:
    """Encodes texts word by word; remembers the ids of words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.written = {byte: character for character, byte in byte_characters().items()}
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._store(pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _store(self, words: pa.Array, ids: np.ndarray, counts: np.ndarray, uses: np.ndarray) -> None:
        self.words, self.ids, self.counts, self.uses = words, ids, counts, uses
        self.starts = np.cumsum(counts) - counts

    def _word(self, word: str) -> list[int]:
        """Ids of one word. One of lower-case letters alone is a single piece for the model."""
        if word.isalpha() and word.lower() == word and unicodedata.is_normalized("NFC", word):
            return [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.written))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: pa.Array) -> None:
        coded = list(map(self._word, words.to_pylist()))
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        ids = np.fromiter((code for word in coded for code in word), np.uint32, counts.sum())
        self._store(
            pa.concat_arrays([self.words, words]), np.concatenate([self.ids, ids]),
            np.concatenate([self.counts, counts]), np.concatenate([self.uses, np.zeros(len(words), np.int64)]),
        )

    def _forget(self) -> None:
        """Drop the half of the words that was used least."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: REMEMBERED // 2])
        self._store(self.words.take(pa.array(kept)), gather(self.ids, self.starts[kept], self.counts[kept]), self.counts[kept], self.uses[kept])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Place of each word among the remembered ones; new words are learned first."""
        found = pc.index_in(words, value_set=self.words)
        if found.null_count:
            missing = words.filter(found.is_null())
            known, new = len(self.words), missing.unique()
            self._learn(new)
            found = pc.replace_with_mask(found, found.is_null(), pc.add(pc.index_in(missing, value_set=new), known).cast(pa.int32()))
        return found.to_numpy()

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text."""
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), MARK_AFTER_WORD, r"\1 \2\3")
        for token in self.special:
            # Written in a text, these tokens have an id of their own, but only as they are spelled.
            plain = pc.if_else(pc.match_substring(texts, token, ignore_case=True), texts, plain)
        return pc.ascii_split_whitespace(plain)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has. NULL counts as empty."""
        cut = self._cut(pc.fill_null(texts, ""))
        every = self._numbers(cut.flatten())
        self.uses += np.bincount(every, minlength=len(self.uses))
        counts = self.counts[every]
        ids = gather(self.ids, self.starts[every], counts)
        before = np.concatenate([[0], np.cumsum(counts)])
        ends = before[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        if len(self.words) > REMEMBERED:
            self._forget()
        return ids, np.diff(ends)


class SpacedWordCodes(WordCodes):
    """Word by word for byte-level vocabularies.

    A cut before a space that a printing character follows, or between a letter and one mark at a
    word's end, never falls inside a piece of the vocabulary's split pattern.
    """

    def _word(self, word: str) -> list[int]:
        if word.removeprefix(" ").isalpha():
            return [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.written))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        odd = pc.or_(pc.match_substring(texts, "\0"), pc.match_substring_regex(texts, r" (\s|$)"))
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        marked = pc.replace_substring_regex(pc.replace_substring(texts, " ", "\0 "), MARK_BEFORE_CUT, "\\1\0\\2")
        cut = pc.split_pattern(marked, "\0")
        if not pc.any(odd).as_py():
            return cut
        # Texts with white space in a row, zero characters or special tokens are cut with more care.
        lists = [self._careful(text) if other else None for text, other in zip(texts.to_pylist(), odd.to_pylist(), strict=True)]
        return pc.if_else(odd, pa.array(lists, pa.list_(pa.string())), cut)

    def _careful(self, text: str) -> list[str]:
        return [text] if any(token in text for token in self.special) else BEFORE_WORD.split(text)


@remembered_alone
def word_codes(definition: str) -> WordCodes:
    """This worker's encoder for a vocabulary file's content."""
    return WordCodes(Tokenizer.from_str(definition))


@remembered_alone
def spaced_word_codes(definition: str) -> SpacedWordCodes:
    """The same for a byte-level vocabulary."""
    return SpacedWordCodes(Tokenizer.from_str(definition))


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch in slices of bounded text length."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    start, held = 0, 0
    for at, size in enumerate(sizes.tolist()):
        if at > start and held + size > GROUP_BYTES:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)
