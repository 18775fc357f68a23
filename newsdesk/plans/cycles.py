"""Load a backlog of poll cycles in order, writing a daily report after each cycle."""

from __future__ import annotations

import logging
import re
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, collect_list, count, lit, when, xxhash64

from newsdesk.operators.staging import materialize_and_measure
from newsdesk.operators.tagging import Tagger
from newsdesk.plans.delivery import Delivery
from newsdesk.plans.load import (
    LoadResult,
    load_increment,
    load_idempotently,
    prepare_increment,
)
from newsdesk.plans.store import Store
from newsdesk.reports.volume import daily_country_report

log = logging.getLogger(__name__)


def run_cycles(
    store: Store, lines: DataFrame, outlets: DataFrame, tagger: Tagger
) -> DataFrame:
    """Load the cycles in ``lines`` after the store's last finished cycle, in ascending order.

    Watermarks advance only between cycles. Returns the store's cycle reports: for each cycle, the
    number of rows added and the country counts for the UTC day it ended on, as of that cycle.

    A cycle is finished once its report is stored, and a restart resumes from there. A ledger tracks
    each cycle's line count and checksum. Only finished cycles that no longer match the ledger are
    reprocessed. They are loaded first, as one increment that adds new rows without changing any
    report. Finished cycles that are absent from ``lines`` are ignored.
    """
    store.create_tables()
    is_finished = _is_finished(store)
    ledger_changes, metrics = materialize_and_measure(
        _build_cycle_ledger_entries(lines).exceptAll(store.cycle_ledger.read()),
        late=collect_list(when(is_finished, col("cycle_no"))),
    )
    if changed_cycles := sorted(metrics["late"]):
        log.warning("the lines of finished cycles have changed: %s", changed_cycles)
        load_increment(
            store, lines.filter(col("cycle_no").isin(changed_cycles)), outlets, tagger
        )
    if metrics["n_rows"]:
        # Entries take effect only once their cycle finishes, so pending ones are safe to write now.
        store.cycle_ledger.append(ledger_changes)
    for cycle_no, delivery in Delivery.per_cycle(lines.filter(~is_finished)):
        label = f"cycle-{cycle_no}-lines-{delivery.n_lines}"
        prepare_kwargs = {
            "delivery": delivery,
            "outlets": outlets,
            "tagger": tagger,
            "label": label,
        }
        result = load_idempotently(
            store, label, partial(prepare_increment, **prepare_kwargs)
        )
        report = build_post_load_report(store, result, outlets, delivery.fetched_on)
        store.cycle_reports.append(report.withColumn("cycle_no", lit(cycle_no)), label)
    return store.cycle_reports.read()


def build_post_load_report(
    store: Store, result: LoadResult, outlets: DataFrame, day: date
) -> DataFrame:
    """Return ``country, n_headlines, day, n_added`` for a UTC day from the post-load snapshot."""
    report = daily_country_report(
        store.headlines.read_around(day, at=result.snapshot), outlets, day
    )
    return report.withColumns({"day": lit(day), "n_added": lit(result.n_rows)})


def _is_finished(store: Store) -> Column:
    if not (labels := store.cycle_reports.labels()):
        return lit(False)
    return col("cycle_no") <= int(re.match(r"cycle-(-?\d+)", labels[-1])[1])


def _build_cycle_ledger_entries(lines: DataFrame) -> DataFrame:
    """Return each cycle's line count and a checksum of ids and fetch times. No payload is read."""
    checksum = bit_xor(xxhash64("line_id", "fetched_at")).alias("checksum")
    return lines.groupBy("cycle_no").agg(count("*").alias("n_lines"), checksum)
