"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over members that stay where they are. Parts of
vectors lie together by (position, entry, salt), in files that one task writes and reads. In a
round every part looks for its nearest entry; only the parts that change their entry are
shuffled to their new owner. Owners then sum up their own members, so little is left to add up
across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftpanel.llm.crowds import attach
from driftpanel.session import new_run_folder, stage

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Integer components end at this size either way, so that squared distances are exact.
LARGEST = 1 << 20
# One owner holds about so many parts even if all parts share an entry.
OWNED = 50_000
ROWS_TOGETHER = 4096

Codebooks = list[np.ndarray]


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """Usable rows with ``numbers``, their components as floor(``SCALE`` * x).

    Vectors that are NULL or hold NULL or non-finite components are left out.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform(doubles, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(usable).withColumn("numbers", bounded)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, the lowest of equally near ones, and its squared distance."""
    entries, errors = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(parts), ROWS_TOGETHER):
        some = parts[start : start + ROWS_TOGETHER]
        distances = (some * some).sum(axis=1)[:, None] - 2 * (some @ book.T) + (book * book).sum(axis=1)
        best = distances.argmin(axis=1)
        entries.append(best.astype(np.int32))
        errors.append(distances[np.arange(len(some)), best].astype(np.int64))
    return np.concatenate(entries), np.concatenate(errors)


def choose_entries(members: DataFrame, books: Codebooks) -> DataFrame:
    """Members with their nearest ``entry``, its ``error`` and whether they ``moved`` to it."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            position, before = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            parts = _matrix(batch.column("part"))
            entry, error = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
            for p, book in enumerate(books):
                here = position == p
                entry[here], error[here] = nearest(parts[here], book)
            found = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(found | {"entry": entry, "error": error, "moved": entry != before})

    return members.mapInArrow(choose, members.drop("error", "moved").schema.add("error", "long").add("moved", "boolean"))


def resident_sums(members: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            owner = batch.column("position").to_numpy().astype(np.int64) * ENTRIES + batch.column("entry").to_numpy()
            owners, inverse = np.unique(owner, return_inverse=True)
            parts = _matrix(batch.column("part"))
            sums = np.zeros((len(owners), parts.shape[1] + 1), np.int64)
            order = np.argsort(inverse, kind="stable")
            firsts = np.searchsorted(inverse[order], np.arange(len(owners)))
            sums[:, :-1] = np.add.reduceat(parts[order].astype(np.int64), firsts, axis=0)
            sums[:, -1] = np.bincount(inverse)
            width = sums.shape[1]
            yield pa.RecordBatch.from_pydict({"owner": np.repeat(owners, width), "place": np.tile(np.arange(width), len(owners)), "total": sums.ravel()})

    # At most PARTS * ENTRIES owners, with one number for each place of a part.
    sums = members.mapInArrow(add_up, "owner long, place long, total long").groupBy("owner", "place").agg(F.sum("total").alias("total"))
    found = sums.toArrow()
    width = books[0].shape[1]
    table = np.zeros((PARTS * ENTRIES, width + 1), np.int64)
    table[found.column("owner").to_numpy(), found.column("place").to_numpy()] = found.column("total").to_numpy()
    fitted = []
    for p, book in enumerate(books):
        own = table[p * ENTRIES : p * ENTRIES + len(book)]
        count = own[:, -1:]
        fitted.append(np.where(count > 0, own[:, :-1] // np.maximum(count, 1), book.astype(np.int64)).astype(np.float64))
    return fitted


def fit_codebooks(members: DataFrame, books: Codebooks, salts: int) -> tuple[DataFrame, Codebooks]:
    """Members and codebooks after ``ROUNDS`` of choosing entries and taking their means."""
    salt = F.pmod(F.xxhash64("row"), F.lit(salts))
    for _ in range(ROUNDS):
        path = new_run_folder(members.sparkSession, "code-members")
        chosen = choose_entries(members, books).drop("error")
        chosen.write.partitionBy("moved").parquet(path)
        kept = members.sparkSession.read.schema(chosen.schema).parquet(path)
        arrived = stage(kept.where("moved").drop("moved").repartition("position", "entry", salt), "code-movers")
        members = kept.where("not moved").drop("moved").unionByName(arrived)
        books = resident_sums(members, books)
    return members, books


def digest(books: Codebooks) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for book in books for x in book.ravel()).encode()).hexdigest()


CODES = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Code and squared error of every usable vector, with the error summed over its label.

    Needs vec_id, embedding and label. A code has two hexadecimal digits for each of the four
    parts. The codebooks start from the vectors of smallest vec_id (of equal ones, the smaller
    vector). Rows that ``integer_vectors`` leaves out get no code; without usable rows there are
    none. Vectors of different length count as if they ended in zeros, as do vectors whose
    length isn't a multiple of four. Repeated rows are coded each on their own, and NULL is a
    label like any other.
    """
    spark = vectors.sparkSession
    usable = stage(integer_vectors(vectors).select("vec_id", "label", "numbers").withColumn("row", F.monotonically_increasing_id()), "code-vectors")
    longest, count = usable.agg(F.max(F.size("numbers")), F.count("*")).first()
    if not count:
        return spark.createDataFrame([], CODES)
    width = max(1, -(-longest // PARTS))
    padded = F.concat("numbers", F.array_repeat(F.lit(0), F.lit(PARTS * width) - F.size("numbers")))
    cut = F.array(*[F.struct(F.lit(p).alias("position"), F.slice(padded, p * width + 1, width).alias("part")) for p in range(PARTS)])
    first = usable.orderBy("vec_id", "numbers").limit(ENTRIES).select(padded.alias("numbers")).collect()
    start = np.array([r.numbers for r in first], np.float64)
    books = [start[:, p * width : (p + 1) * width] for p in range(PARTS)]
    parts = usable.select("row", "vec_id", "label", F.explode(cut).alias("p"))
    parts = parts.select("row", "vec_id", "label", "p.position", F.lit(-1).alias("entry"), "p.part")
    members, books = fit_codebooks(parts, books, -(-count // OWNED))
    digits = F.lower(F.lpad(F.hex("entry"), 2, "0"))
    coded = choose_entries(members, books).groupBy("row", "vec_id", "label").agg(
        F.concat(*[F.max(F.when(F.col("position") == p, digits)) for p in range(PARTS)]).alias("code"), F.sum("error").alias("error")
    )
    coded = stage(coded, "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("sharing"))
    return attach(coded, by_label, "label", F.col("sharing"), count).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
