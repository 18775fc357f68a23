"""Pairs of entities that co-occur in a headline.

Pairs are generated within each row, never across a group of rows, so an entity in a third of all
headlines costs no more per headline than a rare one. A very long text can contain many entities,
so its pairs are split into tiles of bounded size, which are shuffled before being exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from newsdesk.functions.entities import entity_keys
from newsdesk.operators.staging import evaluate_once

TILE_WIDTH = 32


def build_entity_sets(headlines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and ``names``, the sorted entity keys of each headline."""
    return evaluate_once(headlines, "names", entity_keys()).select(*keep_cols, "names")


def build_pair_tiles(entity_sets: DataFrame) -> DataFrame:
    """Split ``names`` into tiles of two blocks, ``left`` and ``right``, covering each pair once.

    ``right`` is null when a block is paired with itself. Most rows have just one such block.
    """
    size, width = F.size("names"), lit(TILE_WIDTH)
    return (
        entity_sets.filter(size > 1)
        .withColumn("i", explode(sequence(lit(1), size, width)))
        .withColumn("j", explode(sequence("i", size, width)))
        .withColumn("left", F.slice("names", col("i"), width))
        .withColumn(
            "right", when(col("j") > col("i"), F.slice("names", col("j"), width))
        )
        .drop("names", "i", "j")
    )


def explode_tiles(tiles: DataFrame) -> DataFrame:
    """Explode each tile into its pairs ``a, b``, with ``a < b``."""
    return (
        tiles.withColumn("a", explode("left"))
        .withColumn("b", explode(coalesce("right", "left")))
        .filter(col("a") < col("b"))
        .drop("left", "right")
    )


def count_co_mentions(headlines: DataFrame) -> DataFrame:
    """Return ``a, b, weight``, where ``weight`` counts the headlines that mention both entities."""
    tiles = (
        build_pair_tiles(build_entity_sets(headlines))
        .groupBy("left", "right")
        .agg(count("*").alias("n"))
    )
    return explode_tiles(tiles).groupBy("a", "b").agg(F.sum("n").alias("weight"))
