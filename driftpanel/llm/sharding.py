"""Split a table into shards of near-equal bytes with a k-d tree over row metadata.

The tree starts with one node that must become ``shards`` leaves. Every node is cut at a
weighted median of its widest metadata dimension, so that each side gets its share of the
bytes, until each leaf holds the target: total bytes / shards. All nodes of a level are cut
together by grouped histograms; only one row per node reaches the Spark driver.

Along a dimension rows are ordered by value, then by the group key's hash (rows with equal
groups stay next to each other), then by the row's own hash. Cuts therefore fall between
groups of equal texts wherever that keeps the sizes near-equal, and divide only groups too
large for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftpanel.session import stage

# An order key has 22 bits for the dimension's value and 32 for the group.
VALUE_STEPS, GROUP_BITS = 1 << 22, 32
KEY_BITS = 54
# Rows of one order key, such as equal texts, are told apart by so many bits of their own hash.
ROW_BITS = 62
# Each histogram resolves this many further bits of the order key.
STEP_BITS = 14
# A cut is exact enough when it misses its share by at most this part of one shard.
TOLERANCE = 0.002
# Rows numbered together within a shard.
ROWS_PER_SLOT_RANGE = 20_000


@dataclass
class Node:
    """A region of the tree that must become ``shards`` leaves, numbered from ``first``."""

    first: int
    shards: int
    dimension: int = 0
    low: float = 0.0
    span: float = 0.0
    wanted: float = 0.0
    cut: int = 0
    row_cut: int = 0


def _of_node(nodes: list[Node], value: Callable[[Node], float | int], shards: int, absent: float | int) -> Column:
    """``value`` of each row's node, looked up by the number of its first leaf."""
    values = {n.first: value(n) for n in nodes}
    return F.element_at(F.lit([values.get(i, absent) for i in range(shards)]), F.col("node") + 1)


def _order_key(nodes: list[Node], shards: int) -> Column:
    """Position of a row along its node's dimension, as a number of KEY_BITS bits."""
    value = F.element_at("metadata", _of_node(nodes, lambda n: n.dimension + 1, shards, 1))
    span = _of_node(nodes, lambda n: n.span or 1.0, shards, 1.0)
    scaled = F.floor((value - _of_node(nodes, lambda n: n.low, shards, 0.0)) / span * (VALUE_STEPS - 1))
    return scaled * (1 << GROUP_BITS) + F.col("group_hash")


def _row_key() -> Column:
    return F.col("row_hash").bitwiseAND((1 << ROW_BITS) - 1)


def _describe(rows: DataFrame, nodes: list[Node], dimensions: int) -> list[Node]:
    """Set each node's widest dimension and the bytes wanted left of its cut; drop empty nodes."""
    bounds = [f(F.col("metadata")[i]).alias(f"{name}{i}") for i in range(dimensions) for name, f in (("low", F.min), ("high", F.max))]
    found = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("bytes").alias("bytes"), *bounds).collect()}
    filled = [n for n in nodes if n.first in found]
    for n in filled:
        r = found[n.first]
        n.dimension = max(range(dimensions), key=lambda i: r[f"high{i}"] - r[f"low{i}"])
        n.low, n.span = r[f"low{n.dimension}"], r[f"high{n.dimension}"] - r[f"low{n.dimension}"]
        n.wanted = r["bytes"] * (n.shards // 2) / n.shards
    return filled


def _find_cuts(rows: DataFrame, nodes: list[Node], shards: int, shard_bytes: float) -> None:
    """Find the weighted medians of all nodes of a level, first along the order key.

    Where the rows of a single order key are too many for either side, they are cut by row hash.
    """
    keyed = rows.select("node", "bytes", _order_key(nodes, shards).alias("key"), _row_key().alias("row_key"))
    crowded = _narrow(keyed.select("node", "bytes", "key"), nodes, shards, shard_bytes, KEY_BITS, "cut")
    if crowded:
        within = F.col("key") == _of_node(crowded, lambda n: n.cut, shards, -1)
        _narrow(keyed.where(within).select("node", "bytes", F.col("row_key").alias("key")), crowded, shards, shard_bytes, ROW_BITS, "row_cut")


def _narrow(keyed: DataFrame, nodes: list[Node], shards: int, shard_bytes: float, bits: int, cut: str) -> list[Node]:
    """Set ``cut`` of each node, a few bits of ``key`` at a time; returns nodes that one key keeps from their share."""
    shift, crowded = bits, []
    while nodes and shift > 0:
        width, shift = min(STEP_BITS, shift), max(0, shift - STEP_BITS)
        past = F.col("key") - _of_node(nodes, lambda n: getattr(n, cut), shards, 0)
        step = F.shiftright("past", shift)
        histogram = (
            keyed.where(F.col("node").isin([n.first for n in nodes]))
            .select("node", "bytes", past.alias("past"))
            .where((F.col("past") >= 0) & (step < (1 << width)))
            .groupBy("node", step.alias("step"))
            .agg(F.sum("bytes").alias("bytes"), F.min("past").alias("lowest"), F.max("past").alias("highest"))
        )
        until = Window.partitionBy("node").orderBy("step")
        crossing = (
            histogram.withColumn("through", F.sum("bytes").over(until))
            .where(F.col("through") >= _of_node(nodes, lambda n: n.wanted, shards, 0.0))
            .groupBy("node")
            .agg(F.min(F.struct("step", "bytes", "through", "lowest", "highest")).alias("at"))
        )
        found = {r["node"]: r["at"] for r in crossing.collect()}
        unsettled = []
        for n in nodes:
            step, bytes_there, through, lowest, highest = found[n.first]
            over = through - n.wanted
            under = bytes_there - over
            if min(over, under) <= TOLERANCE * shard_bytes:
                setattr(n, cut, getattr(n, cut) + ((step + (over < under)) << shift))
            elif lowest == highest:
                setattr(n, cut, getattr(n, cut) + lowest)
                n.wanted = under
                crowded.append(n)
            else:
                setattr(n, cut, getattr(n, cut) + (step << shift))
                n.wanted = under
                unsettled.append(n)
        nodes = unsettled
    return crowded


def kd_shards(
    rows: DataFrame, key: str, size: Column, group: Column, dimensions: list[Column], shards: int, spread: Column | None = None
) -> DataFrame:
    """Assign every row of ``rows`` a ``shard`` (0 to shards - 1) and a gapless ``slot`` in it.

    ``key`` names a column that identifies a row, ``size`` gives its bytes (1 or more),
    ``group`` a 32-bit number that equal rows share, and ``dimensions`` the metadata to
    split on, as numbers; ``spread`` (by default the key) deals the rows of a group that must be
    divided. NULL metadata counts as 0. An empty table gives no rows; with
    fewer rows than shards some shards stay empty. Repeated rows are kept and numbered.
    Returns ``key``, ``bytes``, ``shard`` and ``slot``.
    """
    raw = stage(
        rows.select(
            F.col(key).alias("key"),
            size.cast("long").alias("bytes"),
            group.cast("long").alias("group_hash"),
            F.xxhash64(F.col(key) if spread is None else spread).alias("row_hash"),
            F.array(*[F.coalesce(d.cast("double"), F.lit(0.0)) for d in dimensions]).alias("metadata"),
        ),
        "shard-rows",
    )
    value = F.col("metadata")
    bounds = [F.struct(F.min(value[i]).alias("low"), F.max(value[i]).alias("high")).alias(f"d{i}") for i in range(len(dimensions))]
    totals = raw.agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"), *bounds).first()
    # On this scale the whole table spans 0 to 1 in every dimension.
    scales = [(b["low"] or 0.0, ((b["high"] or 0.0) - (b["low"] or 0.0)) or 1.0) for b in totals[2:]]
    placed = raw.withColumn("metadata", F.array(*[(value[i] - low) / span for i, (low, span) in enumerate(scales)]))
    placed = placed.withColumn("node", F.lit(0))
    level = [Node(0, shards)] if shards > 1 and totals["rows"] else []
    while level:
        filled = _describe(placed, level, len(dimensions))
        _find_cuts(placed, filled, shards, totals["bytes"] / shards)
        position, cut = _order_key(filled, shards), _of_node(filled, lambda n: n.cut, shards, 1 << KEY_BITS)
        right = (position > cut) | ((position == cut) & (_row_key() >= _of_node(filled, lambda n: n.row_cut, shards, 0)))
        moved = F.col("node") + F.when(right, _of_node(filled, lambda n: n.shards // 2, shards, 0)).otherwise(0)
        placed = stage(placed.withColumn("node", moved), "shard-nodes")
        halves = [half for n in filled for half in (Node(n.first, n.shards // 2), Node(n.first + n.shards // 2, n.shards - n.shards // 2))]
        level = [n for n in halves if n.shards > 1]
    numbered = _with_slots(placed.select("key", "bytes", "row_hash", F.col("node").alias("shard")), totals["rows"], shards)
    return numbered.select(F.col("key").alias(key), "bytes", "shard", "slot")


def _with_slots(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """Number each shard's rows from 0 without sorting a whole shard in one task."""
    ranges = max(1, -(-count // (shards * ROWS_PER_SLOT_RANGE)))
    parts = rows.withColumn("part", F.pmod("row_hash", F.lit(ranges)))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "part").orderBy("key")
    return parts.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "part"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1
    )


def document_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Shards of a document table by UTF-8 bytes plus 16 per row, for even training input.

    Dimensions: text length (logarithm), language and text hash. A NULL text has 0 bytes and
    the hash of an empty text; a NULL language is one more language. Rows of a repeated or NULL
    doc_id are kept, each with a slot of its own.
    """
    text = F.coalesce("text", F.lit(""))
    size, crc = F.octet_length(text) + 16, F.crc32(text.cast("binary"))
    language = F.crc32(F.coalesce("lang", F.lit("")).cast("binary"))
    placed = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", size.cast("long").alias("size"), crc.alias("text_crc32"), language.alias("language"))
    placed = stage(placed, "shard-documents")
    dimensions = [F.log("size"), F.col("language"), F.col("text_crc32")]
    spread = F.coalesce("doc_id", -1 - F.col("row"))
    shard = kd_shards(placed, "row", F.col("size"), F.col("text_crc32"), dimensions, shards, spread)
    return placed.join(shard, "row").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
