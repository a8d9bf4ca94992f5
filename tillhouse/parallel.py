"""Submit independent Spark jobs concurrently, so that small tables do not wait for large ones."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 10

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")


def run_parallel(
    spark: SparkSession, names: Iterable[Name], job: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run `job` concurrently for each name and return the results by name, in input order.

    If a job fails, its exception is annotated with the name and raised once the running jobs finish.
    """

    def run_job(name: Name) -> Result:
        try:
            return job(name)
        except Exception as error:
            error.add_note(f"while working on {name}")
            raise

    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_job), name
            )
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
