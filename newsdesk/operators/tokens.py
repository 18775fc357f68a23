"""Text tokenization with token positions and character offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    transform,
    when,
)

from newsdesk.functions.text import TOKEN, spaced_tokens, tokens
from newsdesk.session import task_count


def tokenize_to_rows(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode ``headline`` into one row per token: ``key, pos, token, start_pos, end_pos``.

    Offsets are zero-based, end-exclusive and measured in code points. Repartitioning first avoids
    shuffling token rows and leaves the result partitioned by ``key`` for windows and aggregations.
    """
    exploded = (
        texts.select(*key, "headline")
        .repartition(task_count(texts.sparkSession), *key)
        .select(*key, posexplode(spaced_tokens(col("headline"))).alias("pos", "piece"))
    )
    token = regexp_extract("piece", TOKEN, 0)
    end_pos = (
        F.sum(F.length("piece"))
        .over(Window.partitionBy(*key).orderBy("pos"))
        .cast("int")
    )
    with_end_pos = exploded.select(
        *key, "pos", token.alias("token"), end_pos.alias("end_pos")
    )
    return with_end_pos.withColumn("start_pos", col("end_pos") - F.length("token"))


def tokenize_to_arrays(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`tokenize_to_rows`, but return one row per text: ``key, tokens, pieces, ends``.

    ``pieces`` holds each token with its leading whitespace. The arrays give access to adjacent
    tokens without a window function.
    """
    headline = col("headline")
    tokenized = (
        texts.select(*key, "headline")
        .repartition(task_count(texts.sparkSession), *key)
        .select(
            *key,
            tokens(headline).alias("tokens"),
            spaced_tokens(headline).alias("pieces"),
        )
    )
    remaining_lengths = transform(
        "pieces", lambda piece: sequence(F.length(piece), lit(1))
    )
    end_offsets = transform(
        flatten(remaining_lengths), lambda length, i: when(length == 1, i + 1)
    )
    return tokenized.withColumn("ends", array_compact(end_offsets))
