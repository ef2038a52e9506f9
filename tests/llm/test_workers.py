"""What a Python worker keeps between jobs."""

from __future__ import annotations

import weakref

import numpy as np

from driftpanel.llm import hashing, workers


def test_a_job_leaves_nothing_to_the_next(monkeypatch):
    returned = []
    monkeypatch.setattr(workers, "return_free_memory", lambda: returned.append(1))
    next_model = workers.remembered_alone(lambda size: np.zeros(size))
    monkeypatch.setattr(workers, "_remembered", {})
    hashing.span_hashes(np.zeros(10, np.uint8), np.array([0]), np.array([5]))
    left = weakref.ref(hashing._powers(20)[0])
    assert left() is not None
    assert next_model(3) is next_model(3)
    assert left() is None
    next_model(4)
    assert len(returned) == 2
