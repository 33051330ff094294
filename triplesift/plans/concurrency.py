"""Submit independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so that straggler tasks don't leave the cluster idle.

    Actions inherit the caller's job group and scratch scope. If one fails, the others finish before
    the error is raised.
    """
    with_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, with_thread_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
