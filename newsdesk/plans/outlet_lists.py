"""Bootstrap a store from outlet lists and upsert later lists into it.

``outlet_lists`` is the output of :mod:`newsdesk.sources.csv_tree`: the outlet columns and ``path``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, struct, when

from newsdesk.operators.constraints import has_null_required
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.ranking import first_per_group
from newsdesk.operators.staging import materialize, materialize_and_measure
from newsdesk.plans.checked_append import append_checked
from newsdesk.plans.store import Store
from newsdesk.schemas import OUTLETS

log = logging.getLogger(__name__)

_VALUE_COLUMNS = [column for column in OUTLETS.columns if column != "account"]


def bootstrap_store(store: Store, outlet_lists: DataFrame) -> int:
    """Create missing tables, insert new outlets and return the number inserted.

    Existing rows are left unchanged, so this is safe to rerun.
    """
    store.create_tables()
    return append_checked(
        store.outlets, _admit(store, outlet_lists), on_conflict="skip", label="setup"
    )


def merge_outlet_lists(store: Store, outlet_lists: DataFrame) -> DataFrame:
    """Upsert outlets by account. No rows are deleted.

    Returns the merged table with an ``outcome`` per account: ``inserted``, ``updated`` or
    ``unchanged``. The write is skipped if there are no changes.
    """
    base_snapshot = store.outlets.snapshot()
    existing = store.outlets.read()
    changes, metrics = materialize_and_measure(
        _admit(store, outlet_lists).subtract(existing)
    )
    if metrics["n_rows"]:
        unchanged = existing.join(changes, "account", "left_anti")
        store.outlets.replace(unchanged.unionByName(changes), "merge", base_snapshot)
    old_values = existing.select("account", struct(*_VALUE_COLUMNS).alias("old"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    merged = store.outlets.read().join(old_values, "account", "left")
    return merged.select("account", *_VALUE_COLUMNS, outcome.alias("outcome"))


def refused_lists(outlet_lists: DataFrame) -> DataFrame:
    """Return ``path, reason`` for files that fail validation. One invalid row rejects its file."""
    reason = when(bool_or(has_null_required(OUTLETS.required)), "null_required").when(
        count_distinct("account") < count("*"), "repeated_account"
    )
    return outlet_lists.groupBy("path").agg(reason.alias("reason")).dropna()


def _admit(store: Store, outlet_lists: DataFrame) -> DataFrame:
    """Record rejected files and deduplicate accepted rows by account, keeping the smallest path."""
    outlet_lists = materialize(outlet_lists)
    rejected = Lookup.of(refused_lists(outlet_lists))
    if n_rejected := append_checked(
        store.refused_lists, rejected.rows, on_conflict="skip"
    ):
        log.warning(
            "refused %d outlet lists; see %s", n_rejected, store.refused_lists.path
        )
    accepted = rejected.join_to(outlet_lists, ["path"], "left_anti")
    return first_per_group(accepted, ["account"], ["path"]).select(*OUTLETS.columns)
