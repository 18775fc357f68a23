"""A streaming country report that stays consistent with a changing outlet table.

The stream aggregates by day and account, which is independent of the outlet list. Countries are
joined from the current outlet table only when a report is published. A late-arriving outlet thus
includes its earlier headlines, and a change of country applies retroactively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct, when
from pyspark.sql.streaming import StreamingQuery

from newsdesk.functions.times import calendar_day
from newsdesk.operators.outlets import join_outlets
from newsdesk.schemas import TableSpec
from newsdesk.sources.table import Table, UpsertTable
from newsdesk.streaming import runner
from newsdesk.streaming.counts import upsert_batch

ACCOUNT_COUNTS = TableSpec(
    "account_counts",
    {"day": "date", "account": "string", "n_headlines": "bigint"},
    key=("day", "account"),
)
# Each upsert replaces a whole day, so a country with no remaining outlets drops out of the report.
DAY_REPORTS = TableSpec(
    "day_reports",
    {"day": "date", "countries": "array<struct<country:string,n_headlines:bigint>>"},
    key=("day",),
)


class CountryReport:
    """Headline counts per UTC day and country (looked up in ``outlets``), stored under ``root``."""

    def __init__(self, outlets: Table, root: str) -> None:
        self.outlets = outlets
        self.account_counts = UpsertTable(outlets.spark, root, ACCOUNT_COUNTS)
        self.day_reports = UpsertTable(outlets.spark, root, DAY_REPORTS)

    def start(
        self, headlines: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Publish the report after each batch of ``headlines`` and each outlet table change.

        The outlet table is a second source that triggers micro-batches without affecting counts.
        """
        self.outlets.create()
        reader = self.outlets.spark.readStream.schema(self.outlets.spec.ddl)
        outlet_stream = reader.parquet(
            self.outlets.path, recursiveFileLookup=True
        ).select("account")
        counts = (
            headlines.select(calendar_day("date").alias("day"), "account")
            .unionByName(outlet_stream, allowMissingColumns=True)
            .groupBy("day", "account")
            .agg(count("day").alias("n_headlines"))
            .filter("n_headlines > 0")
        )
        return runner.start(counts, self._publish, checkpoint, every)

    def read(self) -> DataFrame:
        """Read the last published ``day, country, n_headlines``, unaffected by later batches."""
        return self.day_reports.read().select("day", inline("countries"))

    def _publish(self, changed: DataFrame, label: str) -> None:
        """Recompute the batch's days, or all days if the outlets changed since the last report."""
        upsert_batch(self.account_counts, changed, label)
        outlets_snapshot = self.outlets.snapshot()
        counts_snapshot = self.account_counts.snapshot()
        outlets_suffix = (
            f"-outlets-{outlets_snapshot.version}-{outlets_snapshot.numbers[-1]}"
        )
        history_df = self.account_counts.read_with_partitions(counts_snapshot.batches)
        if any(
            last_label.endswith(outlets_suffix)
            for last_label in self.day_reports.labels()[-1:]
        ):
            updates_df = self.account_counts.read_with_partitions(
                counts_snapshot.batches[-1:]
            )
            # Unlike the semi join, this lower bound lets the scan skip files for earlier days.
            recent_df = history_df.filter(
                col("day") >= updates_df.agg(F.min("day")).scalar()
            )
            history_df = recent_df.join(updates_df.select("day"), "day", "left_semi")
        outlets = self.outlets.read_with_partitions(outlets_snapshot.batches)
        country_entry = when(
            col("country").isNotNull(), struct("country", "n_headlines")
        )
        reports_df = (
            join_outlets(
                self.account_counts.newest(history_df), outlets, "country", how="left"
            )
            .groupBy("day", "country")
            .agg(F.sum("n_headlines").alias("n_headlines"))
            .groupBy("day")
            .agg(collect_list(country_entry).alias("countries"))
        )
        self.day_reports.append_once(reports_df, label + outlets_suffix)
