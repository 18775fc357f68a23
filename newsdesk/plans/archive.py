"""Ingest files from a landing folder, then archive them or record them in a ledger.

    claim -> load -> record per-file counts -> archive or mark as processed

Each step is idempotent for a given claim label, so a restart at any point neither loses files nor
duplicates rows. The cost of a load depends only on its own files, not on the size of the archive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from newsdesk.operators.lookup import hint_shuffle_join
from newsdesk.operators.ranking import first_per_group
from newsdesk.operators.tagging import Tagger
from newsdesk.plans.cycles import run_cycles
from newsdesk.plans.delivery import Delivery
from newsdesk.plans.load import LoadResult
from newsdesk.plans.store import Store
from newsdesk.sources.landing import Landing


def load_claimed_files(
    store: Store, landing: Landing, load: Callable[[Delivery, str], LoadResult]
) -> None:
    """Load all pending files. ``load`` must be idempotent for a given label.

    Each non-empty file is recorded in ``store.loaded_files`` under its final path.
    """
    for label in landing.claims():
        if (delivery := Delivery.of_files(landing.read(label))).n_lines:
            result = load(delivery, label)
            store.loaded_files.append_once(
                _count_lines_per_file(delivery, result.rows), label
            )
        landing.finish(label)


def run_claimed_cycles(
    store: Store, landing: Landing, outlets: DataFrame, tagger: Tagger
) -> DataFrame:
    """Call :func:`run_cycles` per claim, so a late file does not cause others to be reread."""
    for label in landing.claims():
        run_cycles(store, landing.read(label).drop("path"), outlets, tagger)
        landing.finish(label)
    return store.cycle_reports.read()


def _count_lines_per_file(delivery: Delivery, added_rows: DataFrame) -> DataFrame:
    """Return ``path, n_lines, n_rejected, n_added``, attributing each added row to its source file.

    Loads filter posts by account and date, so a stored row's source is the first line with the
    same id, account and date. This lineage can still be derived after a restart.
    """
    post_key = ["id", "account", "date"]
    order_by = delivery.landing_order
    valid_lines = delivery.decoded.filter(col("reason").isNull()).select(
        *post_key, *order_by, "path"
    )
    source_lines = first_per_group(valid_lines, post_key, order_by).join(
        hint_shuffle_join(added_rows), post_key, "left_semi"
    )
    return (
        delivery.decoded.select("path", "line_id", "reason")
        .unionByName(source_lines.select("path", "id"), allowMissingColumns=True)
        .groupBy("path")
        .agg(
            count("line_id").alias("n_lines"),
            count("reason").alias("n_rejected"),
            count("id").alias("n_added"),
        )
    )
