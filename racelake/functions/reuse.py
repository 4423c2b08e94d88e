"""Helpers that avoid rebuilding or re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode

T = TypeVar("T")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def evaluate_once(value: Column) -> Column:
    """Wrap a column passed to ``select`` or ``withColumn`` so that downstream steps do not re-evaluate it.

    Predicate pushdown inlines a projected expression into every downstream filter that references it,
    which would parse each body several times. The optimiser cannot inline the output of a generator.
    """
    return explode(array(value))


def prebuilt(build: Callable[..., T]) -> Callable[..., T]:
    """Cache the column expressions that ``build`` returns for the lifetime of the Spark context.

    Building a large expression takes thousands of Py4J calls, and the same expressions are
    needed for every endpoint and every micro-batch.
    """
    cached_build = lru_cache(maxsize=64)(lambda _, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
