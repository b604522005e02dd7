"""Reuse of built column expressions.

Building a large expression costs one call into the JVM per node.  The card
and page expressions are the same for every job, so they are built once per
Spark context and reused; a ``Column`` is immutable, so sharing it is safe.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column

_CACHE: dict[tuple, Column] = {}
_CONTEXT: list[int] = []


def _key_part(value) -> object:
    if isinstance(value, Column):
        return ("col", str(value))
    return ("val", repr(value))


def memo_column(fn):
    """Cache ``fn``'s ``Column`` result by its arguments (columns compared by their text)."""

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        sc = SparkContext._active_spark_context
        if _CONTEXT != [id(sc)]:
            _CACHE.clear()
            _CONTEXT[:] = [id(sc)]
        key = (fn.__module__, fn.__qualname__, tuple(_key_part(a) for a in args), tuple(sorted((k, _key_part(v)) for k, v in kwargs.items())))
        if key not in _CACHE:
            _CACHE[key] = fn(*args, **kwargs)
        return _CACHE[key]

    return wrapper
