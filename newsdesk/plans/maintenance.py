"""Store-wide maintenance jobs: legacy import, retagging and mention indexing."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct

from newsdesk.operators.constraints import check_constraints, split_known_keys
from newsdesk.operators.enrich import with_entity_lists
from newsdesk.operators.flat_form import count_unreadable_lists, restore_list_columns
from newsdesk.operators.lookup import hint_shuffle_join
from newsdesk.operators.mentions import explode_mentions_with_position
from newsdesk.operators.outlets import join_outlets
from newsdesk.operators.tagging import Gazetteer, Tagger
from newsdesk.plans.store import Store
from newsdesk.schemas import ENTITY_LABELS, HEADLINES, TableSpec
from newsdesk.session import task_count
from newsdesk.sources.table import Table

log = logging.getLogger(__name__)

MENTIONS = TableSpec(
    "mentions",
    {
        "id": "bigint",
        "kind": "string",
        "pos": "int",
        "lemma": "string",
        "account": "string",
        "date": "timestamp",
        "country": "string",
    },
    key=("id", "kind", "pos"),
)


@dataclass(frozen=True)
class ImportReport:
    label: str
    n_added: int
    n_unreadable_lists: int


def import_legacy(store: Store, legacy: DataFrame) -> ImportReport:
    """Add the rows of an older store, whose lists are text, unless their id is stored already."""
    label = f"import-{uuid.uuid4().hex[:12]}"
    base_snapshot = store.headlines.snapshot()
    _, new_rows = split_known_keys(legacy, store.headlines.read(), HEADLINES.key)
    staging_path = store.headlines.stage(restore_list_columns(new_rows))
    if n_added := check_constraints(
        store.headlines.read_staged(staging_path), HEADLINES
    ):
        store.headlines.publish(staging_path, label, base_snapshot)
    n_unreadable = count_unreadable_lists(legacy)
    log.info(
        "%s: %d headlines added, %d list texts unreadable", label, n_added, n_unreadable
    )
    return ImportReport(label, n_added, n_unreadable)


def retag(store: Store, tagger: Tagger, source: DataFrame | None = None) -> DataFrame:
    """Write a new version of the headline table with entity lists recomputed by ``tagger``.

    Reads from ``source``, which defaults to the table itself. Returns each row's id, its new entity
    lists and a ``changed`` flag that is true if any list differs from its previous value.
    """
    base_snapshot = store.headlines.snapshot()
    original = store.headlines.read() if source is None else source
    if (
        isinstance(tagger, Gazetteer)
        and tagger.is_broadcast
        and (n_rows := _count_if_ids_valid(original))
    ):
        # With unique ids, (day, id) is an equivalent key, so tagging and writing share one shuffle.
        tagged = with_entity_lists(
            store.headlines.deal_by_day(original, n_rows), tagger, ["day", "id"]
        )
        store.headlines.replace_dealt(tagged, "retag", base_snapshot)
    else:
        store.headlines.replace(
            with_entity_lists(original, tagger), "retag", base_snapshot
        )
    entities = struct(*ENTITY_LABELS)
    joined = store.headlines.read().join(
        hint_shuffle_join(original.select("id", entities.alias("old"))), "id"
    )
    return joined.select(
        "id", *ENTITY_LABELS, (entities != col("old")).alias("changed")
    )


def build_mention_index(index: Table, headlines: DataFrame, outlets: DataFrame) -> None:
    """Write one row per entity mention, with its headline's account and country.

    Files are range-partitioned by lemma, so a lookup for one entity skips nearly all of them. The
    range key also includes the id, which lets a very frequent lemma span multiple files.
    """
    with_country = join_outlets(headlines, outlets, "country", how="left")
    mentions = explode_mentions_with_position(
        with_country, "id", "account", "date", "country"
    )
    index.replace(
        mentions.repartitionByRange("lemma", "id").sortWithinPartitions("lemma", "id")
    )


def _count_if_ids_valid(df: DataFrame) -> int | None:
    """Return the row count, or ``None`` if any id is null or duplicated. Reads only ``id``."""
    ids = df.select("id").repartition(task_count(df.sparkSession), "id")
    n_rows, n_distinct_ids = ids.agg(count("*"), count_distinct("id")).first()
    return n_rows if n_rows == n_distinct_ids else None
