"""Running independent Spark jobs side by side.

Writing a set of small outputs one after another leaves most task slots idle: each job's last tasks
and its scheduling gaps are spent waiting. Jobs submitted from several driver threads share the
executors instead, so the slots left by one job are taken by the next. Each job still runs its whole
plan on the executors; the threads only submit them and wait.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_PARALLEL_JOBS = 4


def run_all(tasks: dict[str, Callable[[], T]], max_parallel: int = DEFAULT_PARALLEL_JOBS) -> dict[str, T | BaseException]:
    """Run every task; return each task's result, or the exception it raised, keyed like `tasks`.

    A failing task does not stop the others. Results come back in the order of `tasks`.
    """
    def guarded(fn: Callable[[], T]) -> T | BaseException:
        try:
            return fn()
        except Exception as exc:  # reported to the caller, which decides what a failure means
            return exc

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tasks)))) as pool:
        futures = {name: pool.submit(guarded, fn) for name, fn in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}


def run_all_or_raise(tasks: dict[str, Callable[[], T]], max_parallel: int = DEFAULT_PARALLEL_JOBS) -> dict[str, T]:
    """Like `run_all`, but re-raise the first failure (in task order) once every task has finished."""
    results = run_all(tasks, max_parallel)
    for outcome in results.values():
        if isinstance(outcome, BaseException):
            raise outcome
    return results
