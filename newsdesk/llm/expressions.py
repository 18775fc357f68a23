"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    lit,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element evaluation inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
