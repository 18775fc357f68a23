"""Load landed lines into a store.

    decode -> filter by account -> deduplicate by id -> drop existing ids -> clean and tag
           -> stage -> validate -> quarantine rejected lines -> publish as one batch -> report

Load types differ only in their admission filter. Batches are published atomically, so a crashed
load can simply be rerun: a partial write can never advance a watermark.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit

from newsdesk.operators.constraints import check_constraints, split_known_keys
from newsdesk.operators.decode import get_accepted_posts, get_rejected_lines
from newsdesk.operators.enrich import enrich_posts
from newsdesk.operators.lookup import BYTES_PER_FIELD, Lookup
from newsdesk.operators.marks import posts_since_mark, seed_watermarks
from newsdesk.operators.ranking import first_per_group
from newsdesk.operators.tagging import Gazetteer, Tagger
from newsdesk.plans.delivery import Delivery
from newsdesk.plans.store import Store
from newsdesk.schemas import GAZETTEER, HEADLINES, LANDED_POSTS, OUTLETS
from newsdesk.sources.dataset import read_table, repartition_small_input
from newsdesk.sources.headline_table import MAX_PROBED_IDS, Summary
from newsdesk.sources.table import Snapshot

log = logging.getLogger(__name__)

# Input lines per quarantine task and output file. Only a few are expected to be rejected.
LINES_PER_QUARANTINE_FILE = 1_000_000

AdmissionFilter = Callable[[DataFrame, Lookup], DataFrame]
"""Takes the decoded posts and the polled accounts, and returns the posts eligible for loading."""


@dataclass(frozen=True)
class Batch:
    """The validated headline rows added by one load.

    Before the commit, ``folder`` is the staging path and ``snapshot`` is the table version used for
    validation. After the commit, ``folder`` is inside the table and ``snapshot`` includes the rows.
    """

    label: str
    delivery: Delivery
    accounts: Lookup
    folder: str
    n_added: int
    snapshot: Snapshot

    @property
    def rows(self) -> DataFrame:
        reader = self.accounts.rows.sparkSession.read.schema(HEADLINES.ddl)
        return reader.parquet(self.folder).select(*HEADLINES.columns)

    def added_per_account(self) -> DataFrame:
        """Return ``account, n_added`` for every polled account, including zero counts."""
        polled = self.accounts.rows.select("account", lit(0).alias("n"))
        added = self.rows.select("account", lit(1).alias("n"))
        return polled.union(added).groupBy("account").agg(F.sum("n").alias("n_added"))

    def counts_per_account(self) -> DataFrame:
        """Return ``account, since, n_lines, n_rejected, n_added`` for every polled account."""
        lines = self.delivery.decoded.select("account", "line_id", "reason")
        return (
            self.accounts.rows.withColumn("is_polled", lit(True))
            .unionByName(lines, allowMissingColumns=True)
            .unionByName(self.rows.select("account", "id"), allowMissingColumns=True)
            .groupBy("account")
            .agg(
                F.max("since").alias("since"),
                count("line_id").alias("n_lines"),
                count("reason").alias("n_rejected"),
                count("id").alias("n_added"),
                bool_or("is_polled").alias("is_polled"),
            )
            .filter("is_polled")
            .drop("is_polled")
        )


class LoadResult(NamedTuple):
    """The rows written by a load and the resulting table snapshot."""

    rows: DataFrame
    n_rows: int
    snapshot: Snapshot


def read_load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Gazetteer]:
    """Read a dataset's landed lines, outlets and gazetteer, in the order load functions expect."""
    return (
        repartition_small_input(read_table(spark, data_dir, LANDED_POSTS)),
        read_table(spark, data_dir, OUTLETS),
        Gazetteer.index(read_table(spark, data_dir, GAZETTEER)),
    )


def load_increment(
    store: Store, lines: DataFrame, outlets: DataFrame, tagger: Tagger
) -> Batch:
    """Load posts since each stored account's watermark, or all eligible posts for an empty store."""
    stored = store.headlines.summary()
    return commit_batch(
        store, prepare_increment(stored, Delivery.of(lines), outlets, tagger)
    )


def prepare_increment(
    stored: Summary,
    delivery: Delivery,
    outlets: DataFrame,
    tagger: Tagger,
    label: str | None = None,
) -> Batch:
    """Prepare the batch for :func:`load_increment` without committing it."""
    return prepare_batch(
        stored, delivery, get_polled_watermarks(stored, outlets), tagger, label=label
    )


def get_polled_watermarks(stored: Summary, outlets: DataFrame) -> Lookup:
    """Return ``account, since`` for stored accounts, or for eligible ones if none are stored."""
    watermarks = Lookup.of(stored.marks())
    return watermarks if watermarks.n_bytes else Lookup.of(seed_watermarks(outlets))


def backfill(
    store: Store, lines: DataFrame, outlets: DataFrame, tagger: Tagger
) -> Batch:
    """Load the history of eligible outlets with no stored rows, which incremental loads skip."""
    stored = store.headlines.summary()
    watermarks = seed_watermarks(outlets).join(stored.marks(), "account", "left_anti")
    return commit_batch(
        store, prepare_batch(stored, Delivery.of(lines), Lookup.of(watermarks), tagger)
    )


def prepare_batch(
    stored: Summary,
    delivery: Delivery,
    accounts: Lookup,
    tagger: Tagger,
    admission_filter: AdmissionFilter = posts_since_mark,
    label: str | None = None,
) -> Batch:
    """Stage and validate the posts that pass ``admission_filter`` and are not already stored.

    Posts are deduplicated by id in landing order, so text and counts keep their first-seen values.
    Cleaning and tagging run after deduplication.
    """
    label = label or f"load-{uuid.uuid4().hex[:12]}"
    posts = get_accepted_posts(delivery.decoded)
    deduplicated = first_per_group(
        admission_filter(posts, accounts), ["id"], delivery.landing_order
    )
    _, new_posts = split_known_keys(
        deduplicated, find_known_ids(stored, delivery), ["id"]
    )
    staging_path = stored.headlines.stage(enrich_posts(new_posts, tagger))
    n_added = check_constraints(stored.headlines.read_staged(staging_path), HEADLINES)
    return Batch(label, delivery, accounts, staging_path, n_added, stored.source)


def find_known_ids(stored: Summary, delivery: Delivery) -> DataFrame:
    """Return a superset of the delivery's ids that are already stored.

    The smaller the overlap with the store, the less data is scanned.
    """
    incoming_ids = get_accepted_posts(delivery.decoded).select("id")
    if delivery.n_lines <= MAX_PROBED_IDS:
        return stored.ids_among([row.id for row in incoming_ids.collect()])
    candidate_ids = stored.ids_near(delivery.id_ranges)
    id_lookup = Lookup(incoming_ids, delivery.n_lines * BYTES_PER_FIELD)
    # Broadcast the ids of a small batch to avoid shuffling the stored ids.
    return (
        id_lookup.join_to(candidate_ids, ["id"], "left_semi")
        if id_lookup.is_small
        else candidate_ids
    )


def load_idempotently(
    store: Store, label: str, prepare: Callable[[Summary], Batch]
) -> LoadResult:
    """Prepare and commit a batch, unless a previous attempt already committed the same label."""
    stored = store.headlines.summary()
    if label in stored.source.labels:
        committed_rows = store.headlines.read_batches(label)
        return LoadResult(committed_rows, committed_rows.count(), stored.source)
    batch = commit_batch(store, prepare(stored))
    return LoadResult(batch.rows, batch.n_added, batch.snapshot)


def log_accounts(store: Store, batch: Batch, update_no: int | None = None) -> Batch:
    """Append an uncommitted batch's counts for every polled account to the account log.

    Call this before the commit, which advances the watermarks being logged. If the commit fails,
    the next attempt's entries supersede these.
    """
    audit_columns = {"label": lit(batch.label), "update_no": lit(update_no)}
    store.account_log.append(
        batch.counts_per_account().withColumns(audit_columns), batch.label
    )
    return batch


def commit_batch(store: Store, batch: Batch) -> Batch:
    """Quarantine the rejected lines and publish the staged rows.

    The quarantine is keyed by line and written first, so a crash between the two writes neither
    loses nor duplicates rejected lines. An empty batch leaves the headline table unchanged.
    """
    delivery = batch.delivery
    if delivery.n_rejected:
        n_files = math.ceil(delivery.n_lines / LINES_PER_QUARANTINE_FILE)
        rejected = get_rejected_lines(delivery.decoded).coalesce(n_files)
        store.quarantine.append_once(rejected, batch.label)
    if batch.n_added:
        published_path = (
            f"{store.headlines.path}/{batch.snapshot.next_folder(batch.label)}"
        )
        snapshot = store.headlines.publish(batch.folder, batch.label, batch.snapshot)
        batch = replace(batch, folder=published_path, snapshot=snapshot)
    log.info(
        "%s: %d lines, %d rejected, %d headlines added",
        batch.label,
        delivery.n_lines,
        delivery.n_rejected,
        batch.n_added,
    )
    return batch
