"""Incremental update loop: load newly landed data, build the daily report, sleep, and repeat."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline_outer, lit, struct, zeroifnull

from newsdesk.operators.tagging import Tagger
from newsdesk.plans.archive import load_claimed_files
from newsdesk.plans.cycles import build_post_load_report
from newsdesk.plans.delivery import Delivery
from newsdesk.plans.load import (
    LoadResult,
    Batch,
    load_idempotently,
    log_accounts,
    get_polled_watermarks,
    prepare_increment,
)
from newsdesk.plans.store import LINE_COUNT_COLUMNS, Store
from newsdesk.reports.volume import daily_country_report
from newsdesk.sources.headline_table import Summary
from newsdesk.sources.landing import Landing
from newsdesk.sources.timelines import as_landed_lines
from newsdesk.streaming import runner

PAUSE = timedelta(seconds=10)


@dataclass(frozen=True)
class UpdateResult:
    """Reports and totals for one iteration of the update loop."""

    day: date
    countries: DataFrame
    """``country, n_headlines`` for the day."""
    accounts: DataFrame
    """``account, since, n_lines, n_rejected, n_added`` for every polled account."""
    n_lines: int = 0
    n_rejected: int = 0
    n_added: int = 0


def run_incremental_updates(
    store: Store,
    landed: DataFrame | Landing,
    read_outlets: Callable[[], DataFrame],
    tagger: Tagger,
    poll_interval: timedelta | None = PAUSE,
) -> Iterator[UpdateResult]:
    """Load landed lines incrementally for as long as the caller consumes the results.

    Each iteration loads all new files, regardless of cycle, as one increment against the current
    watermarks. Its report is also written to ``store.update_reports``, and each polled account's
    counts to ``store.account_log``. An iteration with no new lines writes nothing and yields
    today's report with zero counts. If ``poll_interval`` is None, the loop runs once.

    Lines are processed exactly once across restarts. A stream is checkpointed in the store. A
    :class:`Landing` tracks its own progress, and if it archives its files, iterations do not
    slow down as history grows.
    """
    store.create_tables()
    updates: list[UpdateResult] = []

    def load_delivery(delivery: Delivery, label: str) -> LoadResult:
        load_result, update = _load_increment(
            store, delivery, read_outlets(), tagger, label
        )
        updates.append(update)
        return load_result

    def load_micro_batch(batch_df: DataFrame, label: str) -> None:
        if (delivery := Delivery.of_files(as_landed_lines(batch_df))).n_lines:
            load_delivery(delivery, label)

    while True:
        if isinstance(landed, DataFrame):
            checkpoint = f"{store.root}/_update_progress"
            runner.await_all_streams(
                [runner.start(landed, load_micro_batch, checkpoint)]
            )
        else:
            load_claimed_files(store, landed, load_delivery)
        yield from updates or [_build_empty_update(store, read_outlets())]
        if poll_interval is None:
            return
        updates.clear()
        sleep(poll_interval.total_seconds())


def _load_increment(
    store: Store, delivery: Delivery, outlets: DataFrame, tagger: Tagger, label: str
) -> tuple[LoadResult, UpdateResult]:
    """Load one increment and write its report.

    A report with no countries is written as a single row to preserve its totals.
    """
    update_no = _get_update_number(store, label)

    def prepare_batch(summary: Summary) -> Batch:
        batch = prepare_increment(summary, delivery, outlets, tagger, label)
        return log_accounts(store, batch, update_no)

    load_result = load_idempotently(store, label, prepare_batch)
    totals = {
        "day": delivery.fetched_on,
        "n_lines": delivery.n_lines,
        "n_rejected": delivery.n_rejected,
        "n_added": load_result.n_rows,
    }
    metadata = {**totals, "update_no": update_no}
    report = build_post_load_report(store, load_result, outlets, delivery.fetched_on)
    single_row_df = report.agg(
        collect_list(struct("country", "n_headlines")).alias("all")
    )
    output_df = single_row_df.select(inline_outer("all")).fillna({"n_headlines": 0})
    output_df = output_df.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    store.update_reports.append_once(output_df, label)
    countries = store.country_counts(label, update_no)
    return load_result, UpdateResult(
        countries=countries, accounts=store.account_counts(label), **totals
    )


def _get_update_number(store: Store, label: str) -> int:
    """Return the next update number, or the latest one if ``label`` is already committed."""
    snapshot = store.update_reports.snapshot()
    latest_report = store.update_reports.read_with_partitions(snapshot.batches[-1:])
    last_update_no = (
        latest_report.coalesce(1).agg(zeroifnull(F.max("update_no"))).first()[0]
    )
    return last_update_no if label in snapshot.labels else last_update_no + 1


def _build_empty_update(store: Store, outlets: DataFrame) -> UpdateResult:
    today = datetime.now(timezone.utc).date()
    countries = daily_country_report(store.headlines.read_around(today), outlets, today)
    watermarks = get_polled_watermarks(store.headlines.summary(), outlets).rows
    zero_counts = dict.fromkeys(LINE_COUNT_COLUMNS, lit(0).cast("bigint"))
    return UpdateResult(today, countries, watermarks.withColumns(zero_counts))
