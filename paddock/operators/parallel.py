"""Run independent Spark jobs of one load side by side.

A load writes many tables; at small sizes one table's job leaves most executor cores idle.
Spark schedules jobs submitted from several threads concurrently, so independent writes (all
dimensions, then all facts) are submitted together; ordering between groups is kept by the
caller.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], workers: int = 4) -> dict[str, T]:
    """Run every task and return their results by name; the first error is raised."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
