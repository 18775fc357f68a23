"""Explode the seven entity lists. An *entity* is a ``(kind, lemma)``; kind is the column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_size, col, explode, posexplode

from newsdesk.schemas import ENTITY_LABELS


def explode_mentions(headlines: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return one row per headline and distinct entity, with ``keep_cols`` and ``kind, lemma``."""
    entity_lists = _explode_entity_lists(headlines, keep_cols)
    exploded = entity_lists.select(
        "*", explode(array_distinct("lemmas")).alias("lemma")
    )
    return exploded.filter(col("lemma").isNotNull()).drop("lemmas")


def explode_mentions_with_position(
    headlines: DataFrame, *keep_cols: str | Column
) -> DataFrame:
    """Like :func:`explode_mentions`, but keep duplicates and add each lemma's index as ``pos``."""
    exploded = _explode_entity_lists(headlines, keep_cols).select(
        "*", posexplode("lemmas").alias("pos", "lemma")
    )
    return exploded.filter(col("lemma").isNotNull()).drop("lemmas")


def _explode_entity_lists(
    headlines: DataFrame, keep_cols: tuple[str | Column, ...]
) -> DataFrame:
    projected = headlines.select(*keep_cols, *ENTITY_LABELS)
    entity_lists = projected.unpivot(
        projected.columns[: len(keep_cols)], list(ENTITY_LABELS), "kind", "lemmas"
    )
    return entity_lists.filter(array_size("lemmas") > 0)
