"""Python workers: what they can import and what they remember between tasks."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Hashable
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


_remembered: dict[Hashable, object] = {}


def return_free_memory() -> None:
    """Give memory that finished work no longer needs back to the system.

    Arrow and the C library keep what was freed, often more than a worker has in use.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def remembered_alone[T](build: Callable[..., T]) -> Callable[..., T]:
    """Let a worker keep what ``build`` returned last, and nothing of the other operators.

    Workers serve one job after another. Models and word caches of finished jobs would add up
    to more memory than an executor has.
    """

    @wraps(build)
    def get(*arguments: Hashable) -> T:
        key = (build, arguments)
        if key not in _remembered:
            another = all(own is not build for own, _ in _remembered)
            _remembered.clear()
            if another:
                return_free_memory()
            _remembered[key] = build(*arguments)
        return _remembered[key]

    return get


def share_package(spark: SparkSession) -> None:
    """Add the package's folder to the import path of the session's Python workers.

    It matters where the package runs from a checkout; an installed one is found anyway.
    """
    folder = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if folder not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, folder])
