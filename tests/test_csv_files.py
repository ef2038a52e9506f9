"""Extracts read from files on disk, damaged ones included. The lines are made up for the tests."""

from __future__ import annotations

import gzip
import logging
import random
from datetime import datetime

from driftpanel.sources.csv_files import csv_inputs
from driftpanel.sources.tables import MANIFEST_SCHEMA


def test_broken_downloads_are_left_out_whole(spark, tmp_path, caplog):
    rng = random.Random(1)
    lines = {i: [f"{k},ñ{rng.random()}" for k in range(3000)] for i in (1, 2, 3, 4)}
    encodings = dict.fromkeys(range(1, 7), "ISO-8859-1") | {3: "UTF-8"}
    rows = [(i, "2022-2023", "hp", f"{i}/wide file+{i}.CSV", ["22"], "old", encodings[i], datetime(2024, 1, i)) for i in range(1, 7)]
    for i, own in lines.items():
        path = tmp_path / f"{i}/wide file+{i}.CSV.gz"
        path.parent.mkdir()
        packed = gzip.compress("\n".join([f"key,v_{i}", *own, ""]).encode(encodings[i])) if i != 4 else b"no gzip file"
        path.write_bytes(packed[: len(packed) // 2] if i == 2 else packed)
    (tmp_path / "5").mkdir()
    (tmp_path / "5/wide file+5.CSV.gz").write_bytes(gzip.compress(b""))
    with caplog.at_level(logging.WARNING, logger="driftpanel"):
        got = csv_inputs(spark.createDataFrame(rows, MANIFEST_SCHEMA), str(tmp_path), None, None, suffix=".gz")
    headers = {r.file_id: r.header_line for r in got.release_files.collect()}
    assert headers == {1: "key,v_1", 2: None, 3: "key,v_3", 4: None, 5: "", 6: None}
    found = {}
    for r in got.extract_lines.orderBy("file_id", "line_id").collect():
        found.setdefault(r.file_id, []).append(r.line)
    assert found == {1: lines[1], 3: lines[3]}
    assert sorted(m for m in caplog.messages if "its end" in m) == [
        f"leaving out file {tmp_path}/{i}/wide file+{i}.CSV.gz: it can't be read to its end" for i in (2, 4)
    ]
