"""Decode landed JSON lines into typed posts, with a rejection reason for each invalid line."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    from_json,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    to_json,
    when,
)

from newsdesk.functions.times import parse_iso8601
from newsdesk.operators.staging import evaluate_once
from newsdesk.operators.strict_json import JSON_NULL, with_parsed_json
from newsdesk.schemas import (
    LANDING_ORDER,
    POST_COLUMNS,
    POST_KEYS,
    REQUIRED_POST_COLUMNS,
)

_VARIANT_POST_SCHEMA = ", ".join(f"{key} variant" for key in POST_KEYS)

# The JSON types that convert to each column type without loss.
_COMPATIBLE_TYPES = {
    "string": ["STRING"],
    "bigint": ["BIGINT"],
    "int": ["BIGINT"],
    "array<string>": ["ARRAY<STRING>", f"ARRAY<{JSON_NULL}>"],
}

# Captures the JSON text up to the next number outside a string, and that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]++)'


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's ``payload`` once and add ``reason`` and the eleven post columns.

    ``reason`` is null for a valid line. Otherwise it is the first of these that applies:

    - ``bad_json``: the payload is not exactly one JSON object;
    - ``missing_key``: one of the eleven keys is absent;
    - ``bad_date``: the date is not an ISO-8601 instant;
    - ``null_required``: the id, url or text is null;
    - ``bad_type``: a value is incompatible with its column type.

    Only invalid lines keep their payload. This needs no shuffle and also works on a stream.
    """
    parsed = with_parsed_json(lines, "payload", "post", _VARIANT_POST_SCHEMA)
    typed_cols = {
        name: _typed_field(key, sql_type) for key, (name, sql_type) in POST_KEYS.items()
    }
    validated = evaluate_once(
        parsed.withColumns(typed_cols), "reason", _rejection_reason()
    )
    payload = when(col("reason").isNotNull(), col("payload"))
    return validated.withColumn("payload", payload).select(
        *lines.columns, "reason", *POST_COLUMNS
    )


def get_accepted_posts(decoded: DataFrame) -> DataFrame:
    """Return valid lines as posts, attributed to the polled account, not the payload's user."""
    valid = decoded.filter(col("reason").isNull())
    order_cols = [name for name in decoded.columns if name == LANDING_ORDER]
    return valid.select("line_id", "cycle_no", "account", *POST_COLUMNS, *order_cols)


def get_rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return invalid lines with their original payload and rejection reason."""
    invalid = decoded.filter(col("reason").isNotNull())
    return invalid.select("line_id", "account", "reason", "payload")


def _raw_field(key: str) -> Column:
    """Return the JSON value for a key as a variant. It is SQL null only if the key is absent."""
    return col(f"post.{key}")


def _typed_field(key: str, sql_type: str) -> Column:
    if key == "media":
        return _media_text()
    if sql_type == "timestamp":
        return parse_iso8601(_raw_field(key).try_cast("string"))
    return _raw_field(key).try_cast(sql_type)


def _media_text() -> Column:
    """Extract ``media`` as JSON text, preserving key order and number formatting.

    A variant sorts keys and writes 2.0 as 2, so non-null media is read from the raw payload. Only a
    bare string comes from the variant, because ``from_json`` would strip its quotes. ``from_json``
    also rounds decimals to doubles, so where any may occur, numbers are temporarily quoted and
    prefixed with a marker. Mixed-type values report only as ``VARIANT`` and may contain decimals.
    """

    def extract_media(payload: Column) -> Column:
        return from_json(payload, "media string")["media"]

    media = _raw_field("media")
    payload = col("payload")
    schema = schema_of_variant(media)
    marker = sha2(payload, 256)
    quoted = regexp_replace(
        payload, lit(_NEXT_NUMBER_PATTERN), format_string('$1"%s$2"', marker)
    )
    lossless = regexp_replace(
        extract_media(quoted), format_string('"?%s([^"]+)"?', marker), lit("$1")
    )
    return (
        when(is_variant_null(media), None)
        .when(schema == "STRING", to_json(media))
        .when(schema.rlike("DECIMAL|DOUBLE|VARIANT"), lossless)
        .otherwise(extract_media(payload))
    )


def _rejection_reason() -> Column:
    required_keys = [
        key for key, (name, _) in POST_KEYS.items() if name in REQUIRED_POST_COLUMNS
    ]
    type_checked_keys = [key for key in POST_KEYS if key not in ("date", "media")]
    return (
        when(col("post").isNull(), "bad_json")
        .when(
            reduce(or_, [_raw_field(key).isNull() for key in POST_KEYS]), "missing_key"
        )
        .when(col("date").isNull(), "bad_date")
        .when(
            reduce(or_, [is_variant_null(_raw_field(key)) for key in required_keys]),
            "null_required",
        )
        .when(reduce(or_, map(_has_type_mismatch, type_checked_keys)), "bad_type")
    )


def _has_type_mismatch(key: str) -> Column:
    """Check whether a non-null value has the wrong JSON type or fails to cast.

    A cast alone would accept "1" or 1.0 as an integer, and a type check alone would miss overflow.
    """
    column, sql_type = POST_KEYS[key]
    is_compatible = (
        schema_of_variant(_raw_field(key)).isin(_COMPATIBLE_TYPES[sql_type])
        & col(column).isNotNull()
    )
    return ~(is_variant_null(_raw_field(key)) | is_compatible)
