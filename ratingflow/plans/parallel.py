"""Running independent jobs of one session side by side."""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def side_by_side(spark: SparkSession, jobs: list[Callable[[], Any]], at_once: int = 2) -> list[Any]:
    """The results of ``jobs`` in their order, ``at_once`` of them running at a time.

    Boosted fits are long chains of short Spark jobs; a second chain uses the
    cores that the first leaves idle between them.
    """
    with ThreadPool(min(at_once, len(jobs))) as pool:
        # Each job gets a thread target of its own, which carries the caller's job properties.
        return pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs], chunksize=1)
