"""Reuse of column expressions that nearly every query needs."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Expressions = TypeVar("Expressions")


def built_once(build: Callable[..., Expressions]) -> Callable[..., Expressions]:
    """Remember the expressions that `build` gives for its arguments, while the application runs.

    Each operator on a column is a call into the JVM, which adds up to much of the time of a small
    query. Expressions hold no data, so nothing here can go stale.
    """

    @lru_cache(maxsize=64)
    def remembered(_application: SparkContext, *arguments: Hashable) -> Expressions:
        return build(*arguments)

    @wraps(build)
    def reuse(*arguments: Hashable) -> Expressions:
        return remembered(SparkContext.getOrCreate(), *arguments)

    return reuse
