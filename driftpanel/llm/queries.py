"""The corpus operators as jobs: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftpanel.llm import (
    bpe, fingerprints, html_text, jaccard_join, mixing, packing, passages, sharding, token_files, toxicity, vector_codes, vectors,
)
from driftpanel.llm.workers import share_package
from driftpanel.sources.tables import read_table


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_vocabulary_path() -> str:
    """The vocabulary of lower-case words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, folder, name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(corpus_table(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.token_digests(corpus_table(spark, folder, "documents"), vocabulary_path())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 40 with near-equal bytes."""
    return sharding.document_shards(corpus_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from every document."""
    return mixing.document_mix(corpus_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to binary files, as read back from them."""
    return token_files.stored_tokens(corpus_table(spark, folder, "documents"), vocabulary_path())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return passages.repeated_passages(corpus_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies by word shingles."""
    return jaccard_join.near_copies(corpus_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones that aren't held out."""
    return toxicity.toxicity_scores(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates of the same label."""
    return vectors.vector_links(corpus_table(spark, folder, "embeddings"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how alike it is to an edited form and to its neighbour."""
    return fingerprints.document_fingerprints(corpus_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of four bytes, with the error that this makes."""
    return vector_codes.vector_codes(corpus_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.packed_documents(corpus_table(spark, folder, "documents"), word_vocabulary_path())
