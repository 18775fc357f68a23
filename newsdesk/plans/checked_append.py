"""Atomic batch appends that enforce table constraints."""

from __future__ import annotations

import math
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    when,
    zeroifnull,
)

from newsdesk.operators.constraints import (
    ConstraintViolation,
    check_constraints,
    flag_known_keys,
    has_null_required,
    split_known_keys,
)
from newsdesk.operators.lookup import Lookup, hint_shuffle_join, estimate_total_bytes
from newsdesk.operators.ranking import first_per_group
from newsdesk.operators.staging import materialize, materialize_and_measure
from newsdesk.schemas import FETCHED_POSTS, REQUIRED_POST_COLUMNS
from newsdesk.sources.table import Table

POSTS = replace(
    FETCHED_POSTS, name="posts", key=("id",), required=REQUIRED_POST_COLUMNS
)

_FETCH_KEY = ["cycle_no", "fetch_id"]


def append_checked(
    table: Table,
    df: DataFrame,
    on_conflict: Literal["error", "skip"] = "error",
    label: str = "append",
) -> int:
    """Validate and append one batch, and return the number of rows added.

    A null in a required column raises :class:`ConstraintViolation` and nothing is appended. The
    same applies to duplicate or existing keys, unless ``on_conflict`` is ``"skip"``, which skips
    existing keys and keeps the smallest row per new key. An empty batch is a no-op.
    """
    if on_conflict not in ("error", "skip"):
        raise ValueError(f"on_conflict must be 'error' or 'skip', not {on_conflict!r}")
    spec, base_snapshot = table.spec, table.snapshot()
    if on_conflict == "skip":
        deduplicated = first_per_group(
            df.select(*spec.columns), spec.key, list(spec.columns)
        )
        _, df = split_known_keys(deduplicated, table.read(), spec.key)
    staging_path = table.stage(df)
    staged_rows = table.read_staged(staging_path)
    n_rows = check_constraints(staged_rows, spec)
    if on_conflict == "error":
        existing_keys, _ = split_known_keys(
            staged_rows.select(*spec.key), table.read(), spec.key
        )
        if conflict := existing_keys.first():
            raise ConstraintViolation(
                f"{spec.name}: key already stored, such as {conflict.asDict()}"
            )
    if n_rows:
        table.publish(staging_path, label, base_snapshot)
    return n_rows


def append_fetches(posts: Table, fetched: DataFrame, headlines: DataFrame) -> DataFrame:
    """Append each fetch in ``fetched`` to ``posts``, accepting or rejecting it as a whole.

    Returns ``cycle_no, fetch_id, n_rows, status, n_written``. The statuses, in order of
    precedence, are ``null_required``, ``repeated_id`` (within the cycle), ``known_id`` (in
    ``headlines``, or appended in an earlier cycle) and ``appended``.

    All fetches are prevalidated in one job. Only conflicts with earlier cycles depend on previous
    results, so only that check runs cycle by cycle.
    """
    unique_ids = materialize(_find_ids_unique_in_cycle(fetched))
    prevalidated = _prevalidate_fetches(fetched, unique_ids, headlines)
    is_valid = col("status").isNull()
    prevalidated, metrics = materialize_and_measure(
        prevalidated,
        n_bytes=estimate_total_bytes(prevalidated),
        cycles=collect_set(when(is_valid, col("cycle_no"))),
    )
    appended_cycles = (label.partition("cycle-")[2] for label in posts.labels())
    last_cycle_no = max(map(int, filter(None, appended_cycles)), default=-math.inf)
    for cycle_no in sorted(
        cycle_no for cycle_no in metrics["cycles"] if cycle_no > last_cycle_no
    ):
        in_cycle = col("cycle_no") == cycle_no
        conflicts = _find_conflicting_fetches(unique_ids.filter(in_cycle), posts)
        valid_fetches = prevalidated.filter(is_valid & in_cycle).select(*_FETCH_KEY)
        accepted = valid_fetches.join(
            hint_shuffle_join(conflicts), _FETCH_KEY, "left_anti"
        )
        new_posts = Lookup(accepted, metrics["n_bytes"]).join_to(
            fetched.filter(in_cycle), _FETCH_KEY
        )
        posts.append(new_posts, f"cycle-{cycle_no}")

    written_counts = (
        posts.read().groupBy(*_FETCH_KEY).agg(count("*").alias("n_written"))
    )
    return (
        prevalidated.join(
            hint_shuffle_join(_find_conflicting_fetches(unique_ids, posts)),
            _FETCH_KEY,
            "left",
        )
        .join(hint_shuffle_join(written_counts), _FETCH_KEY, "left")
        .select(
            *_FETCH_KEY,
            "n_rows",
            coalesce("status", "clash", lit("appended")).alias("status"),
            zeroifnull("n_written").alias("n_written"),
        )
    )


def _find_ids_unique_in_cycle(fetched: DataFrame) -> DataFrame:
    """Return ``cycle_no, id, fetch_id`` for ids that occur exactly once in their cycle.

    Null and duplicate ids fail their fetch anyway, and dropping them keeps skewed keys out of joins.
    """
    grouped = fetched.dropna(subset="id").groupBy("cycle_no", "id")
    id_counts = grouped.agg(
        count("*").alias("n_rows"), F.min("fetch_id").alias("fetch_id")
    )
    return id_counts.filter(col("n_rows") == 1).drop("n_rows")


def _prevalidate_fetches(
    fetched: DataFrame, unique_ids: DataFrame, headlines: DataFrame
) -> DataFrame:
    """Return each fetch's row count and any failure status that is independent of earlier cycles."""
    row_stats = fetched.groupBy(*_FETCH_KEY).agg(
        count("*").alias("n_rows"),
        bool_or(has_null_required(POSTS.required)).alias("has_null"),
    )
    id_stats = (
        flag_known_keys(unique_ids, headlines, ["id"])
        .groupBy(*_FETCH_KEY)
        .agg(count("*").alias("n_lone"), bool_or("is_known").alias("has_known"))
    )
    status = (
        when(col("has_null"), "null_required")
        .when(zeroifnull("n_lone") < col("n_rows"), "repeated_id")
        .when(col("has_known"), "known_id")
    )
    fetch_stats = row_stats.join(hint_shuffle_join(id_stats), _FETCH_KEY, "left")
    return fetch_stats.select(*_FETCH_KEY, "n_rows", status.alias("status"))


def _find_conflicting_fetches(unique_ids: DataFrame, posts: Table) -> DataFrame:
    """Return the fetches containing an id that was appended in an earlier cycle."""
    appended = posts.read().select("id", col("cycle_no").alias("appended_in"))
    conflicts = unique_ids.join(hint_shuffle_join(appended), "id").filter(
        "appended_in < cycle_no"
    )
    return conflicts.select(*_FETCH_KEY, lit("known_id").alias("clash")).distinct()
