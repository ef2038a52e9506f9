"""From raw documents to token ids: the steps that prepare a text corpus for training.

Each stage is a function of (session, documents, folder of the input tables). ``run`` writes
every stage's result as Parquet under the session's shared folder and reads it back for the
next one, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftpanel.llm import bpe, jaccard_join, mixing, passages, toxicity
from driftpanel.llm.queries import corpus_table, vocabulary_path
from driftpanel.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the labels of the input folder teach it."""
    model = toxicity.fit(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id of each group of near copies."""
    groups = jaccard_join.near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    cut = passages.remove_repeats(docs).where("n_removed = 0 or text != ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(mixing.mix_sources(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    coded = bpe.encode_documents(docs.select("doc_id", "source", "lang", "text"), vocabulary_path())
    same = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "lang", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
