"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def literal_at(values: Iterable, index: Column | str) -> Column:
    """Return the literal at the zero-based int ``index`` in ``values``, or null if it is out of bounds."""
    return get(lit(list(values)), index)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array column as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
