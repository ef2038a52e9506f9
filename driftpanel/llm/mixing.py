"""Mix sources to target weights by repeating documents.

Words are summed per source; each source gets a target from its weight; every document is
then taken floor(rate) times plus once more with probability equal to the rate's fraction,
decided by a hash of its key, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.session import stage

WORD = r"[^\x20\x09-\x0D]+"
# The source table is sent to all executors up to this many rows (a few MB), else shuffled.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source, from rows of (source, source_size).

    Sources in code point order, NULL last, get ``weights`` in turn. Together they share
    ``share`` times all words. A target never passes ``most`` times its source's size: what
    is above goes to the others by weight. So target = min(cap, level * weight), and the
    level is the greatest of those found by filling sources in order of cap / weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place)
    capped = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    filling = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies`` for the mix.

    Needs doc_id, text and source; columns of the same names as the added ones are replaced.
    NULL is a source of its own; documents without words have size 0 and add none. Rows with
    equal doc_id get the same number of copies. An empty table gives no rows.
    """
    sized = documents.withColumn("size", word_count(F.col("text"))).drop("source_size", "target", "copies")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sums, weights, share, most), "source-targets")
    targets = targets.withColumnRenamed("source", "mixed_source")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / float(1 << 53)
    whole = F.floor(rate)
    copies = (whole + (chance < rate - whole).cast("int")).cast("int")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("mixed_source"))).withColumn("copies", copies).drop("mixed_source")


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every document as many times as ``copies`` says."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)


def document_mix(documents: DataFrame) -> DataFrame:
    """Per document the words that the mix takes from it, repeats counted."""
    mixed = mix_sources(documents.select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
