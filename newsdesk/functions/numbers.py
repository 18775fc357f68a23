"""Predicates on integer columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def isin_numbers(expression: str, numbers: Iterable[int]) -> Column:
    """Like ``isin``, but send the whole list to the JVM in one call instead of one per value."""
    literals = ", ".join(f"{number:d}L" for number in numbers)
    return expr(f"{expression} IN ({literals})") if literals else lit(False)
