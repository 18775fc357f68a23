"""Strict JSON parsing for string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from newsdesk.operators.staging import evaluate_once

JSON_NULL = "VOID"


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, sql_type: str = "variant"
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, null unless it is one JSON value of ``sql_type``.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
    second element only if the input has no trailing content.

    Duplicate keys resolve to the last value. Spark supports this only through a session config,
    which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(input_col)
    wrapped = concat(lit("["), input_col, lit(","), sentinel.cast("string"), lit("]"))
    parsed = evaluate_once(df, output_col, try_parse_json(wrapped))
    is_valid = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return evaluate_once(
        parsed,
        output_col,
        when(is_valid, try_variant_get(output_col, "$[0]", sql_type)),
    )


def json_type(parsed: Column | str, path: str) -> Column:
    """Return the SQL type at ``path``: ``JSON_NULL`` for a JSON null, null for a missing path.

    A number is a ``BIGINT`` only if it fits in 64 bits and has no fraction or exponent.
    """
    return schema_of_variant(try_variant_get(parsed, path, "variant"))
