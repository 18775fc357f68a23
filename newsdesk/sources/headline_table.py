"""The headline table and the summary that lets incremental loads avoid a full table scan.

A load needs each account's high-water mark and the incoming IDs that are already stored. A rollup
by batch, day and account provides the first and prunes the ID lookup to a few partitions, so cost
scales with the size of the load rather than the table. When IDs do not increase over time, Parquet
Bloom filters prune the lookup instead. Reports also use the rollup to find the batches for a day.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from newsdesk.functions.numbers import isin_numbers
from newsdesk.functions.times import calendar_day, day_bounds
from newsdesk.operators.constraints import ConstraintViolation
from newsdesk.operators.lookup import Lookup
from newsdesk.schemas import HEADLINES, TableSpec
from newsdesk.session import task_count
from newsdesk.sources.table import ConcurrentWrite, Snapshot, Table, batch_name

ROWS_PER_COMPACTED_FILE = 1_000_000
# Bounds on the target rows per task when repartitioning by day.
FEWEST_DEALT_ROWS = 2_000
MOST_DEALT_ROWS = 100_000
# Maximum IDs per point lookup. Beyond this, false positives make the Bloom filters ineffective.
MAX_PROBED_IDS = 2000

SUMMARY = TableSpec(
    "summary",
    {
        "source_batch": "string",
        "day": "date",
        "account": "string",
        "n_headlines": "bigint",
        "latest": "timestamp",
        "min_id": "bigint",
        "max_id": "bigint",
    },
)


class HeadlineTable(Table):
    """The headline table at ``<root>/headlines``, with one summary per version in ``_summary``."""

    # Each row group gets the smallest Bloom filter (1 to 512 KB) that fits its IDs. The writer
    # populates all ten candidates at once, so capping rows is cheaper than allowing larger filters.
    parquet_options = {
        "parquet.block.row.count.limit": "140000",
        "parquet.bloom.filter.enabled#id": "true",
        "parquet.bloom.filter.fpp#id": "0.00001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number#id": "10",
        "parquet.bloom.filter.max.bytes": str(512 * 1024),
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, HEADLINES)

    def summary(self) -> Summary:
        """Return the current snapshot's summary. Call once per load and reuse for all lookups."""
        return Summary(self, self.snapshot())

    def added_per_batch(self) -> DataFrame:
        """Count the rows added per batch and account, as ``label, account, n_added``."""
        return (
            self.read_appended()
            .groupBy("label", "account")
            .agg(count("*").alias("n_added"))
        )

    def read_around(
        self, day: date, zone: str = "UTC", at: Snapshot | None = None
    ) -> DataFrame:
        """Read the UTC day partitions overlapping a local day, without listing other partitions."""
        start, end = day_bounds(day, zone)
        utc_days = {instant.date() for instant in (start, end - timedelta.resolution)}
        partition_dirs = self._folders_of(
            sorted(map(str, utc_days)), at or self.snapshot()
        )
        return self._resolve(self.read_with_partitions(partition_dirs))

    def rollup(self, version: int) -> Table:
        """Return a version's summary table as last written, without refreshing it."""
        spec = SUMMARY.named(f"of-version-{version}")
        return Table(self.spark, f"{self.path}/_summary", spec, self.max_batches)

    def deal_by_day(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Add ``day`` and range-partition by day and ID, splitting skewed days across tasks.

        Grouping by both columns and then calling :meth:`replace_dealt` needs no further shuffle.
        """
        # Use more tasks than usual, since each needs memory for both processing and writing.
        parallelism = min(3 * task_count(self.spark), n_rows // FEWEST_DEALT_ROWS)
        n_partitions = max(parallelism, n_rows // MOST_DEALT_ROWS + 1)
        dated_df = rows.withColumn("day", calendar_day(col("date").cast("timestamp")))
        return dated_df.repartitionByRange(n_partitions, "day", "id")

    def replace_dealt(self, rows: DataFrame, label: str, based_on: Snapshot) -> None:
        """Like :meth:`replace`, for rows that retain the partitioning from :meth:`deal_by_day`."""
        staging_dir = self._new_staging_folder()
        typed_cols = [
            col(name).cast(sql_type) for name, sql_type in self.spec.columns.items()
        ]
        sorted_df = rows.select(*typed_cols, "day").sortWithinPartitions("day", "id")
        sorted_df.write.options(**self.parquet_options).partitionBy("day").parquet(
            staging_dir
        )
        self._publish_version(staging_dir, label, based_on)

    def _folders_of(self, days: Sequence[str], at: Snapshot) -> list[str]:
        """Return the partition directories for the given days.

        With many batches, use the rollup as an index. Check unindexed batches on the file system.
        """
        indexed_dirs, unindexed_batches = [], at.batches
        if len(at.batches) > 2 * self.max_batches:
            rollup = self.rollup(at.version)
            rollup_snapshot = rollup.snapshot()
            # A rollup newer than the snapshot may have skipped batches that were merged.
            if (
                last_summarized := _get_last_summarized_batch(rollup_snapshot)
            ) <= at.numbers[-1]:
                n_summarized = bisect_right(at.numbers, last_summarized)
                dirs_by_name = {
                    batch_name(path): path for path in at.batches[:n_summarized]
                }
                rollup_df = rollup.read_with_partitions(rollup_snapshot.batches)
                matching_df = rollup_df.filter(
                    col("day").isin([*map(date.fromisoformat, days)])
                )
                partitions = (
                    matching_df.select("source_batch", "day").distinct().collect()
                )
                indexed_dirs = [
                    f"{dirs_by_name[name]}/day={day}"
                    for name, day in partitions
                    if name in dirs_by_name
                ]
                unindexed_batches = at.batches[n_summarized:]
        candidates = (
            f"{batch}/day={day}" for batch in unindexed_batches for day in days
        )
        return indexed_dirs + [
            path for path in candidates if self._files.exists(f"{self.path}/{path}")
        ]

    def _start_segment(self, snapshot: Snapshot) -> Snapshot:
        """Start a segment and refresh the rollup so it never lags by more than one segment."""
        return Summary(self, super()._start_segment(snapshot)).source

    def _compact(self, snapshot: Snapshot) -> None:
        """Compact into a new version, reusing the summary totals since the rows are unchanged."""
        label = snapshot.labels[-1]
        next_snapshot = Snapshot(snapshot.version + 1)
        batch = batch_name(next_snapshot.next_folder(label))
        rollup = self.rollup(next_snapshot.version)
        totals_df = Summary(self, snapshot).per_day_and_account()
        rollup_staging_dir = rollup.stage(
            totals_df.withColumn("source_batch", lit(batch))
        )
        staging_dir = self._stage_compacted(
            snapshot, rollup.read_staged(rollup_staging_dir)
        )
        self._publish_version(staging_dir, label, snapshot)
        # Publish the summary last: if it is missing, it is rebuilt from the data on first open.
        with suppress(ConcurrentWrite):
            rollup.publish(rollup_staging_dir, "1", based_on=Snapshot())

    def _stage_compacted(self, snapshot: Snapshot, summary_df: DataFrame) -> str:
        """Stage one file per day (several for large days) and validate against the summary."""
        totals_df = summary_df.select("day", "account", "n_headlines", "latest")
        staging_dir = self._new_staging_folder()
        n_files = ceil(F.sum("n_headlines") / ROWS_PER_COMPACTED_FILE).alias("n_files")
        files_per_day = Lookup.of(totals_df.groupBy("day").agg(n_files))
        (
            files_per_day.join_to(
                self.read_with_partitions(snapshot.batches), ["day"], "left"
            )
            .repartition("day", pmod(xxhash64("id"), "n_files"))
            .select(*HEADLINES.columns, "day")
            .sortWithinPartitions("day", "id")
            .write.options(**self.parquet_options)
            .partitionBy("day")
            .parquet(staging_dir)
        )
        staged_groups = self.read_staged(staging_dir).groupBy(
            calendar_day("date"), "account"
        )
        combined_df = totals_df.union(staged_groups.agg(count("*"), F.max("date")))
        if (
            mismatch := combined_df.groupBy(*totals_df.columns)
            .count()
            .filter("count != 2")
            .first()
        ):
            raise ConstraintViolation(
                f"compacting would change {mismatch.account} on {mismatch.day}"
            )
        return staging_dir


class Summary(Table):
    """The rollup of the headline table as of the ``source`` snapshot.

    It is derived only from published rows, and opening it backfills any missing batches. Each
    label is the number of the last source batch summarized.
    """

    def __init__(self, headlines: HeadlineTable, source: Snapshot) -> None:
        spec = headlines.rollup(source.version).spec
        super().__init__(
            headlines.spark, f"{headlines.path}/_summary", spec, headlines.max_batches
        )
        self.headlines = headlines
        self.source = source
        self._folders = {batch_name(path): path for path in source.batches}
        rollup_snapshot = self.snapshot()
        last_summarized = _get_last_summarized_batch(rollup_snapshot)
        numbered_batches = zip(source.batches, source.numbers)
        if missing_batches := [
            path for path, number in numbered_batches if number > last_summarized
        ]:
            rollup_snapshot = self.append(
                self._roll_up(missing_batches), str(source.numbers[-1]), rollup_snapshot
            )
        paths = [f"{self.path}/{batch_dir}" for batch_dir in rollup_snapshot.batches]
        rollup_df = self._resolve(self.read_with_partitions(rollup_snapshot.batches))
        self._rows = self._in_one_task_if_small(rollup_df, paths)

    def marks(self) -> DataFrame:
        """Return each account's high-water mark (latest headline date) as ``account, since``."""
        return self._rows.groupBy("account").agg(F.max("latest").alias("since"))

    def per_day_and_account(self) -> DataFrame:
        return self._rows.groupBy("day", "account").agg(
            F.sum("n_headlines").alias("n_headlines"),
            F.max("latest").alias("latest"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
        )

    def ids_near(self, ranges: Sequence[Sequence[int]]) -> DataFrame:
        """Return a superset of the stored IDs within a small number of ``low, high`` ranges.

        Only partitions whose min/max IDs overlap a range are read. Pruning is effective because
        IDs increase over time, but correctness does not depend on that.
        """
        if not ranges or not self.source.batches:
            return self.headlines.read_with_partitions([]).select("id")
        ranges_col = from_json(lit(json.dumps(ranges)), "array<array<bigint>>")
        low, high = col("low"), col("high")
        partitions_df = (
            self._rows.groupBy("source_batch", col("day").cast("string"))
            .agg(F.min("min_id").alias("low"), F.max("max_id").alias("high"))
            .filter(
                exists(
                    ranges_col, lambda bounds: (bounds[0] <= high) & (low <= bounds[1])
                )
            )
        )
        partition_dirs = [
            f"{self._folders[batch]}/day={day}"
            for batch, day, _, _ in partitions_df.collect()
        ]
        lower_bounds, upper_bounds = zip(*ranges, strict=True)
        candidates_df = self.headlines.read_with_partitions(partition_dirs).select("id")
        return candidates_df.filter(
            col("id").between(min(lower_bounds), max(upper_bounds))
        )

    def ids_among(self, ids: Sequence[int]) -> DataFrame:
        """Look up at most ``MAX_PROBED_IDS`` IDs, regardless of ordering, and return those stored.

        The predicate is pushed down to Parquet, which skips row groups whose Bloom filter matches
        none of the IDs. Bloom filters have no false negatives, so the result is exact.
        """
        candidates_df = self.ids_near([(value, value) for value in set(ids)])
        return candidates_df.filter(isin_numbers("id", ids))

    def _resolve(self, batches: DataFrame) -> DataFrame:
        """Exclude batches superseded by a merge; the merged batch has its own rollup rows."""
        batch_number_expr = "bigint(substring_index(source_batch, '-', 1))"
        return (
            super()
            ._resolve(batches)
            .filter(isin_numbers(batch_number_expr, self.source.numbers))
        )

    def _roll_up(self, batch_dirs: Sequence[str]) -> DataFrame:
        paths = [f"{self.headlines.path}/{batch_dir}" for batch_dir in batch_dirs]
        df = self._in_one_task_if_small(
            self.headlines.read_with_partitions(batch_dirs), paths
        )
        return df.groupBy(col("batch").alias("source_batch"), "day", "account").agg(
            count("*").alias("n_headlines"),
            F.max("date").alias("latest"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )


def _get_last_summarized_batch(rollup_snapshot: Snapshot) -> int:
    return max(map(int, rollup_snapshot.labels), default=0)
