"""The store: headline, outlet and job metadata tables under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdesk.schemas import OUTLETS, QUARANTINE, TableSpec
from newsdesk.session import new_work_folder_path
from newsdesk.sources.headline_table import HeadlineTable
from newsdesk.sources.table import Table, UpsertTable

LINE_COUNT_COLUMNS = dict.fromkeys(["n_lines", "n_rejected", "n_added"], "bigint")

REFUSED_LISTS = TableSpec(
    "refused_lists", {"path": "string", "reason": "string"}, key=("path", "reason")
)
CYCLE_REPORTS = TableSpec(
    "cycle_reports",
    {
        "cycle_no": "int",
        "country": "string",
        "day": "date",
        "n_headlines": "bigint",
        "n_added": "bigint",
    },
)
UPDATE_REPORTS = TableSpec(
    "update_reports",
    {
        "update_no": "int",
        "country": "string",
        "day": "date",
        "n_headlines": "bigint",
        **LINE_COUNT_COLUMNS,
    },
)
CYCLE_LEDGER = TableSpec(
    "cycle_ledger",
    {"cycle_no": "int", "n_lines": "bigint", "checksum": "bigint"},
    key=("cycle_no",),
)
# ``update_no`` and ``since`` are null for streams, which have no reports or high-water marks.
ACCOUNT_LOG = TableSpec(
    "account_log",
    {
        "label": "string",
        "update_no": "int",
        "account": "string",
        "since": "timestamp",
        **LINE_COUNT_COLUMNS,
    },
    key=("label", "account"),
)
LOADED_FILES = TableSpec(
    "loaded_files", {"path": "string", **LINE_COUNT_COLUMNS}, key=("path",)
)


class Store:
    """The tables under ``root``. Constructing a store performs no I/O."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.headlines = HeadlineTable(spark, root)
        self.outlets = Table(spark, root, OUTLETS)
        self.quarantine = UpsertTable(spark, root, QUARANTINE)
        self.refused_lists = Table(spark, root, REFUSED_LISTS)
        self.cycle_reports = Table(spark, root, CYCLE_REPORTS)
        self.update_reports = Table(spark, root, UPDATE_REPORTS)
        self.cycle_ledger = UpsertTable(spark, root, CYCLE_LEDGER)
        self.account_log = UpsertTable(spark, root, ACCOUNT_LOG)
        self.loaded_files = Table(spark, root, LOADED_FILES)

    @property
    def tables(self) -> list[Table]:
        return [table for table in vars(self).values() if isinstance(table, Table)]

    @classmethod
    def scratch(cls, spark: SparkSession, headlines: DataFrame | None = None) -> Store:
        """Create a store in the shared working directory, optionally seeded with ``headlines``."""
        store = cls(spark, new_work_folder_path(spark, "store"))
        if headlines is not None:
            store.headlines.append(headlines, "copy")
        return store

    def create_tables(self) -> None:
        """Create the headline and outlet tables if they do not exist."""
        self.headlines.create()
        self.outlets.create()

    def account_counts(self, label: str) -> DataFrame:
        """Return ``account, since, n_lines, n_rejected, n_added`` as logged for one load."""
        log_rows = _read_batches_for_label(self.account_log, label)
        return log_rows.filter(col("label") == label).drop("label", "update_no")

    def country_counts(self, label: str, update_no: int) -> DataFrame:
        """Return ``country, n_headlines`` from the report for one update."""
        report = _read_batches_for_label(self.update_reports, label).filter(
            col("update_no") == update_no
        )
        return report.select("country", "n_headlines").dropna()

    def compact(self) -> None:
        """Compact the headline and quarantine tables. Must not run concurrently with a load."""
        self.headlines.compact()
        self.quarantine.compact()


def _read_batches_for_label(table: Table, label: str) -> DataFrame:
    """Read a superset of one load's rows: one batch for the latest load, else the full table."""
    snapshot = table.snapshot()
    if snapshot.labels[-1:] != [label]:
        return table.read()
    return table.read_with_partitions(snapshot.batches[-1:]).select(*table.spec.columns)
