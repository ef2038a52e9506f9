"""A small record, kept beside the data, of the folder that holds each item's current copy.

An item has two folders and uses them in turn: a new copy is written whole into the one not in
use, and only then does the record point there. So a stopped write leaves the copy before it
readable, and any number of replacements takes the room of two. The record itself is written the
same way, as two numbered files of which the newer whole one counts.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

Entries = dict[str, dict[str, Any]]


def _hadoop_file(spark: SparkSession, path: str):
    """The file system and path object by which Spark itself reaches ``path``."""
    context = spark.sparkContext
    file = context._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(context._jsc.hadoopConfiguration()), file


def _read(spark: SparkSession, path: str) -> dict[str, Any] | None:
    system, file = _hadoop_file(spark, path)
    if not system.exists(file):
        return None
    stream = system.open(file)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return None  # a write that was stopped; the other file is whole


def _newest(spark: SparkSession, root: str) -> dict[str, Any]:
    found = [_read(spark, f"{root}/current-{i}.json") for i in (0, 1)]
    return max((f for f in found if f), key=lambda f: f["number"], default={"number": 0, "entries": {}})


def read_record(spark: SparkSession, root: str) -> Entries:
    """What the record of ``root`` says of each item; empty where nothing was recorded."""
    return _newest(spark, root)["entries"]


def next_folder(entries: Entries, name: str) -> str:
    """The folder, relative to the record's, that the next copy of ``name`` goes to."""
    used = entries.get(name, {}).get("folder", "")
    return f"{name}/{0 if used.endswith('/1') or not used else 1}"


def record_copy(spark: SparkSession, root: str, name: str, folder: str, **facts: Any) -> None:
    """Make ``folder`` the current copy of ``name``, with ``facts`` about it."""
    newest = _newest(spark, root)
    number = newest["number"] + 1
    entries = newest["entries"] | {name: {"folder": folder, **facts}}
    system, file = _hadoop_file(spark, f"{root}/current-{number % 2}.json")
    stream = system.create(file, True)
    try:
        stream.write(bytearray(json.dumps({"number": number, "entries": entries}).encode()))
    finally:
        stream.close()
