"""Independent writes of one step, run at the same time.

The writes of one small day or batch take less time to compute than to plan and commit, so they
gain from not waiting for each other; large ones share the cluster as Spark schedules them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def together(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run all ``writes`` and return their results; if any fail, the first failure is raised once all have ended."""
    if len(writes) < 2:
        return [w() for w in writes]
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(w)) for w in writes]
    return [r.result() for r in running]
