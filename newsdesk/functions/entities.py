"""Conversions between tagger output, the seven stored entity lists, and string entity keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    concat,
    expr,
    flatten,
    lit,
    sort_array,
    split,
    transform,
)

from newsdesk.schemas import ENTITY_LABELS


def entities_by_label(entities_col: str) -> dict[str, Column]:
    """Split a ``(label, lemma)`` array column into the seven entity lists, keyed by column name.

    The lists preserve text order and duplicates. Entities with any other label are dropped.
    """
    return {
        kind: expr(f"filter({entities_col}, entity -> entity.label = '{label}').lemma")
        for kind, label in ENTITY_LABELS.items()
    }


def entity_count() -> Column:
    """Return the total size of a row's seven entity lists."""
    return sum(coalesce(array_size(kind), lit(0)) for kind in ENTITY_LABELS)


def entity_key(kind: Column | str, lemma: Column | str) -> Column:
    """Build a ``kind:lemma`` entity key. Keys sort by kind and then by lemma."""
    return concat(kind, lit(":"), lemma)


def entity_keys() -> Column:
    """Return the sorted, distinct entity keys from a row's seven entity lists."""

    def keys_for_kind(kind: str) -> Column:
        return transform(kind, lambda lemma: entity_key(lit(kind), lemma))

    key_arrays = array_compact(array(*map(keys_for_kind, ENTITY_LABELS)))
    return sort_array(array_except(flatten(key_arrays), array(lit(None))))


def split_entity_key(key: Column | str, suffix: str = "") -> list[Column]:
    """Split an entity key into the columns ``kind<suffix>`` and ``lemma<suffix>``."""
    parts = split(key, ":", 2)
    return [parts[0].alias(f"kind{suffix}"), parts[1].alias(f"lemma{suffix}")]
