"""Column expressions shared by the operators on texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use``
    names it.  Inside ``transform`` and the like an outer expression would
    otherwise be computed again for each element."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: longest runs without space, \\t, \\n, \\v, \\f, \\r."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]"), "")


def count_of(array: Column, holds: Callable[[Column], Column]) -> Column:
    """How many elements of ``array`` fulfil a condition."""
    return F.size(F.filter(array, holds))
