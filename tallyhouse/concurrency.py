"""Submit independent Spark jobs concurrently so one can start while another's last tasks finish."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8


class StepsFailedError(RuntimeError):
    """Raised when one or more steps fail. ``errors`` maps step names to their exceptions."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run every step to completion, even if others fail, and return the results by name.

    The steps inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: error
        for name, future in futures.items()
        if (error := future.exception()) is not None
    }
    if errors:
        raise StepsFailedError(errors) from next(iter(errors.values()))
    return {name: future.result() for name, future in futures.items()}
