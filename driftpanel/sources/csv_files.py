"""Extracts as CSV files on disk, found and decoded as the delivery manifest says.

Spark reads the files as text, so a large one is split over many tasks; compressed ones are
unpacked on the way. Every text line is one record, also when it is empty, and an open quote ends with
its line. The bytes of a line are decoded with the encoding that the manifest gives for its file.

A file counts only if it can be read to its end. The lines are therefore stored before anything is
built from them: a download that broke off fails there, is named in a warning and left out whole.
"""

from __future__ import annotations

import logging
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftpanel.session import stage
from driftpanel.sources.tables import Inputs

log = logging.getLogger("driftpanel")

UNREADABLE = re.compile(r"FAILED_READ_FILE\S*\] Encountered error while reading file (.*?)\.\s+SQLSTATE")
# A local path is written with one slash or three after its scheme.
EMPTY_HOST = r"^(\w+):///"


def listed_path(spark: SparkSession, path: str) -> str | None:
    """The path of a file as Spark spells it; None when there is no such file."""
    try:
        return re.sub(EMPTY_HOST, r"\1:/", spark.read.text(path).inputFiles()[0])
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def file_records(spark: SparkSession, files: dict[int, tuple[str, str, str]]) -> DataFrame:
    """(file_id, line_id, block, line) of all ``files``: path, path as listed and encoding by file_id.

    ``line_id`` ascends within each ``block`` of a file. Files of one encoding are read together.
    """
    ids = F.broadcast(spark.createDataFrame([(own, listed) for own, (_, listed, _) in files.items()], "file_id bigint, listed string"))
    parts = []
    for encoding in sorted({e for _, _, e in files.values()}):
        raw = spark.read.text([path for path, _, e in files.values() if e == encoding]).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.regexp_replace("_metadata.file_path", EMPTY_HOST, "$1:/").alias("listed"),
            F.decode(F.col("value").cast("binary"), encoding).alias("line"),
        )
        parts.append(raw.join(ids, "listed").select("file_id", "line_id", "block", "line"))
    return reduce(DataFrame.unionByName, parts)


def readable_records(spark: SparkSession, files: dict[int, tuple[str, str, str]]) -> tuple[DataFrame, list[int]]:
    """Stored records of the files that can be read to their end, and the ids of those files.

    Each file that can't be is named in a warning, and the others are read again without it.
    """
    files = dict(files)
    while files:
        try:
            return stage(file_records(spark, files), "csv-lines"), list(files)
        except (Py4JJavaError, PySparkException) as err:
            named = UNREADABLE.search(str(err))
            path = re.sub(EMPTY_HOST, r"\1:/", named[1]) if named else None
            broken = [own for own, (_, listed, _) in files.items() if listed == path]
            if not broken:
                raise
            for own in broken:
                log.warning("leaving out file %s: it can't be read to its end", files.pop(own)[0])
    return spark.createDataFrame([], "file_id bigint, line_id bigint, block bigint, line string"), []


def csv_inputs(release_files: DataFrame, folder: str, measure_map: DataFrame, area_codes: DataFrame, suffix: str = "") -> Inputs:
    """Inputs whose headers and lines come from the files that ``release_files`` lists.

    A file lies at its ``file_path`` below ``folder``, with ``suffix`` added, such as ``.gz``. A file that
    isn't there or can't be read to its end counts as missing; one without any line has an empty
    header. The manifest has one row per delivered file, so it is gone through on the driver.
    """
    spark = release_files.sparkSession
    files = {}
    for file in release_files.select("file_id", "file_path", "encoding").collect():
        path = f"{folder.rstrip('/')}/{file.file_path.lstrip('/')}{suffix}"
        if listed := listed_path(spark, path):
            files[file.file_id] = (path, listed, file.encoding)
    records, whole = readable_records(spark, files)
    # A file's header is the first row of its first block.
    first = F.struct(F.min("line_id").alias("line_id"), F.min_by("line", "line_id").alias("line"))
    headers = {r.file_id: r.header for r in records.where("block = 0").groupBy("file_id").agg(first.alias("header")).collect()}
    found = [(own, headers[own].line_id if own in headers else None, headers[own].line if own in headers else "") for own in whole]
    known = F.broadcast(spark.createDataFrame(found, "file_id bigint, header_id bigint, header_line string"))
    lines = records.join(known.select("file_id", "header_id"), "file_id").where("line_id != header_id").select("file_id", "line_id", "line")
    manifest = release_files.drop("header_line").join(known.drop("header_id"), "file_id", "left")
    return Inputs(manifest, lines, measure_map, area_codes)
