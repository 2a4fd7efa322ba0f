"""Submitting independent Spark jobs at the same time.

A Spark application runs jobs from several driver threads concurrently; the
scheduler shares the executors between them.  Writing independent tables this
way keeps the cluster busy while each job's small final stages run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def in_parallel(tasks: Mapping[str, Callable[[], T]], workers: int = 8) -> dict[str, T]:
    """Run the callables concurrently and return their results by name; the first
    failure is raised once all have finished."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
