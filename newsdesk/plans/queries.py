"""Store jobs that run against a dataset directory. Each function takes ``(spark, data_dir)``.

The dataset is read-only. Each job runs against a new store in the shared working directory and
returns its results from that store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from newsdesk.functions.entities import entity_count
from newsdesk.operators.tagging import Gazetteer
from newsdesk.plans.checked_append import POSTS, append_fetches
from newsdesk.plans.cycles import run_cycles
from newsdesk.plans.load import backfill, load_increment, read_load_inputs
from newsdesk.plans.maintenance import (
    MENTIONS,
    build_mention_index,
    import_legacy,
    retag,
)
from newsdesk.plans.named_tables import COUNTRY_HISTORY_SQL, NamedTables
from newsdesk.plans.outlet_lists import merge_outlet_lists, bootstrap_store
from newsdesk.plans.store import Store
from newsdesk.schemas import (
    FETCHED_POSTS,
    GAZETTEER,
    HEADLINES,
    LEGACY_HEADLINES,
    OUTLET_FILES,
    OUTLETS,
)
from newsdesk.session import new_work_folder_path
from newsdesk.sources.csv_tree import read_packed_outlet_lists
from newsdesk.sources.dataset import read_table, repartition_small_input
from newsdesk.sources.table import Table


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new store from the source outlet lists and return its outlet table."""
    store = Store.scratch(spark)
    bootstrap_store(
        store, read_packed_outlet_lists(read_table(spark, data_dir, OUTLET_FILES))
    )
    return store.outlets.read()


def upsert_outlet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source outlet lists into the outlet table and return each row's merge outcome."""
    store = Store.scratch(spark)
    store.outlets.append(read_table(spark, data_dir, OUTLETS), "copy")
    outlet_lists = read_packed_outlet_lists(read_table(spark, data_dir, OUTLET_FILES))
    return merge_outlet_lists(store, outlet_lists)


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each eligible outlet's landed history into an empty store and return the headlines."""
    store = Store.scratch(spark)
    load_increment(store, *read_load_inputs(spark, data_dir))
    return store.headlines.read()


def ingest_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed lines as one incremental batch and return the inserted rows."""
    store = Store.scratch(spark, read_table(spark, data_dir, HEADLINES))
    batch = load_increment(store, *read_load_inputs(spark, data_dir))
    return store.headlines.read_batches(batch.label)


def batch_count_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed lines as one incremental batch and count inserted rows per polled account."""
    store = Store.scratch(spark, read_table(spark, data_dir, HEADLINES))
    return load_increment(store, *read_load_inputs(spark, data_dir)).added_per_account()


def run_update_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines cycle by cycle and return each cycle's total and country report."""
    store = Store.scratch(spark, read_table(spark, data_dir, HEADLINES))
    return run_cycles(store, *read_load_inputs(spark, data_dir))


def query_store_by_name(
    spark: SparkSession, data_dir: str, statement: str = COUNTRY_HISTORY_SQL
) -> DataFrame:
    """Run a SQL statement after opening, loading and compacting a store, and union the results."""
    store = Store.scratch(spark, read_table(spark, data_dir, HEADLINES))
    lines, outlets, gazetteer = read_load_inputs(spark, data_dir)
    store.outlets.append(outlets, "copy")
    with NamedTables(store) as views:

        def run_query(stage: str) -> DataFrame:
            return views.sql(statement).select(lit(stage).alias("stage"), "*")

        after_open = run_query("opened")
        load_increment(store, lines, outlets, gazetteer)
        after_load = run_query("loaded")
        store.compact()
        return after_open.union(after_load).union(run_query("compacted"))


def backfill_new_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill listed outlets that have no stored rows and return a summary per account."""
    store = Store.scratch(spark, read_table(spark, data_dir, HEADLINES))
    batch = backfill(store, *read_load_inputs(spark, data_dir))
    inserted = store.headlines.read_batches(batch.label)
    with_all_accounts = inserted.unionByName(
        batch.accounts.rows, allowMissingColumns=True
    )
    return with_all_accounts.groupBy("account").agg(
        count("id").alias("n_added"),
        F.sum(entity_count()).alias("n_entities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def append_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each fetch atomically to a new post table and return the validation results."""
    posts = Table(spark, new_work_folder_path(spark, "posts"), POSTS)
    fetched_posts = read_table(spark, data_dir, FETCHED_POSTS)
    return append_fetches(posts, fetched_posts, read_table(spark, data_dir, HEADLINES))


def import_legacy_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy store into the current one and return the inserted rows."""
    store = Store.scratch(spark, read_table(spark, data_dir, HEADLINES))
    report = import_legacy(
        store, repartition_small_input(read_table(spark, data_dir, LEGACY_HEADLINES))
    )
    return store.headlines.read_batches(report.label)


def retag_stored_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag the stored headlines with the current gazetteer and report which rows changed."""
    gazetteer = Gazetteer.index(read_table(spark, data_dir, GAZETTEER))
    return retag(
        Store.scratch(spark),
        gazetteer,
        repartition_small_input(read_table(spark, data_dir, HEADLINES)),
    )


def entity_mention_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the inverted index from entities to headlines."""
    index = Table(spark, new_work_folder_path(spark, "index"), MENTIONS)
    headlines = read_table(spark, data_dir, HEADLINES)
    build_mention_index(index, headlines, read_table(spark, data_dir, OUTLETS))
    return index.read()
