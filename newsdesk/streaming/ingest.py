"""Streaming ingestion of landed lines into a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from newsdesk.operators.lookup import Lookup
from newsdesk.operators.tagging import Tagger
from newsdesk.plans.archive import load_claimed_files
from newsdesk.plans.delivery import Delivery
from newsdesk.plans.load import (
    LoadResult,
    Batch,
    load_idempotently,
    log_accounts,
    get_polled_watermarks,
    prepare_batch,
)
from newsdesk.plans.store import Store
from newsdesk.schemas import TableSpec
from newsdesk.sources.headline_table import Summary
from newsdesk.sources.landing import Landing
from newsdesk.sources.table import Table
from newsdesk.sources.timelines import as_landed_lines
from newsdesk.streaming import runner

POLLED_ACCOUNTS = TableSpec("polled_accounts", {"account": "string"}, key=("account",))


class Ingest:
    """Appends each post from a polled account exactly once, even if it arrives late or repeatedly.

    Posts are deduplicated against the stored IDs only. Account watermarks are not used, since they
    would drop the older half of a timeline that spans two batches.

    The polled accounts are fixed at the first start and persisted in ``checkpoint``. Otherwise a
    restart would drop any outlets missing from an initial partial batch. Each batch's per-account
    counts are written to ``store.account_log`` and then passed to ``report``.
    """

    def __init__(
        self,
        store: Store,
        outlets: DataFrame,
        tagger: Tagger,
        checkpoint: str,
        report: Callable[[DataFrame], object] | None = None,
    ) -> None:
        self.store = store
        self.tagger = tagger
        self.checkpoint = checkpoint
        self.report = report
        accounts_table = Table(store.spark, checkpoint, POLLED_ACCOUNTS)
        if not accounts_table.exists():
            accounts_table.append(
                get_polled_watermarks(store.headlines.summary(), outlets).rows
            )
        self._accounts = Lookup.of(
            accounts_table.read().withColumn("since", lit(None).cast("timestamp"))
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest a stream of landed lines, leaving the source files in place."""

        def load_batch(batch_df: DataFrame, label: str) -> None:
            self._load(Delivery.of_files(as_landed_lines(batch_df)), label)

        return runner.start(lines, load_batch, self.checkpoint, every)

    def work_off(self, landing: Landing) -> None:
        """Load all pending files, then archive them or record them in a ledger."""
        load_claimed_files(self.store, landing, self._load)

    def _load(self, delivery: Delivery, label: str) -> LoadResult:
        def prepare(summary: Summary) -> Batch:
            batch = prepare_batch(
                summary,
                delivery,
                self._accounts,
                self.tagger,
                _filter_to_polled_accounts,
                label,
            )
            return log_accounts(self.store, batch)

        result = load_idempotently(self.store, label, prepare)
        if self.report:
            self.report(self.store.account_counts(label))
        return result


def start_ingest(
    store: Store, outlets: DataFrame, tagger: Tagger, lines: DataFrame, checkpoint: str
) -> StreamingQuery:
    """Start an :class:`Ingest` that processes all available lines and then stops."""
    return Ingest(store, outlets, tagger, checkpoint).start(lines)


def _filter_to_polled_accounts(posts: DataFrame, accounts: Lookup) -> DataFrame:
    return accounts.join_to(posts, ["account"], "left_semi")
