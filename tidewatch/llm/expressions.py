"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with the value worked out only once."""
    return F.element_at(F.transform(F.array(value), result), 1)


def in_chunks(items: Column, size: int) -> Column:
    """An array, not empty, as an array of arrays of ``size`` items, the last one shorter."""
    return given(items, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / size).cast("int")),
                                                 lambda i: F.slice(all_, i * size + 1, F.lit(size))))
