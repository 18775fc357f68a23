"""Filter out streamed posts that are older than their account's watermark from earlier cycles.

Spark's built-in watermark is global, so a high-volume account would cause a low-volume account's
posts to be treated as late. State keyed by account would work, but it would send all of a hot
account's posts through one task. Instead, each batch is aggregated to one row per account and
cycle, those rows advance the watermarks, and the watermarks are joined back to the posts in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from newsdesk.operators.constraints import split_known_keys
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.marks import INITIAL_WATERMARK
from newsdesk.operators.ranking import last_per_group
from newsdesk.operators.staging import materialize_and_measure
from newsdesk.schemas import TableSpec
from newsdesk.sources.table import Table, UpsertTable
from newsdesk.streaming import runner

ACCEPTED_POSTS = TableSpec(
    "passed_posts",
    {
        "fetch_id": "bigint",
        "feed_pos": "int",
        "cycle_no": "int",
        "account": "string",
        "id": "bigint",
        "date": "timestamp",
        "since": "timestamp",
    },
    key=("fetch_id", "feed_pos"),
)

# Per account: the latest cycle, the watermark before that cycle, and the cycle's max date so far.
WATERMARKS = TableSpec(
    "marks",
    {
        "account": "string",
        "cycle_no": "int",
        "since": "timestamp",
        "latest": "timestamp",
    },
    key=("account",),
)

_CYCLE_LABEL_SEPARATOR = "-up-to-cycle-"


class WatermarkFilter:
    """Writes accepted posts to a table under ``root``, each with the watermark applied to it.

    Cycles must arrive in order, but a batch may hold several and a cycle may span several batches.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial_watermarks: DataFrame
    ) -> None:
        """Store ``initial_watermarks`` (``account, since``) unless ``root`` has watermarks."""
        self.passed = Table(spark, root, ACCEPTED_POSTS)
        self.marks = UpsertTable(spark, root, WATERMARKS)
        if not self.marks.exists():
            null_columns = {"cycle_no": lit(None), "latest": lit(None)}
            self.marks.append(initial_watermarks.withColumns(null_columns), "start")

    def start(
        self, fetched_posts: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        columns = [name for name in ACCEPTED_POSTS.columns if name != "since"]
        valid_posts = fetched_posts.dropna(subset=["id", "date"]).select(*columns)
        return runner.start(valid_posts, self.handle, checkpoint, every)

    def handle(self, batch: DataFrame, label: str) -> None:
        """Filter one micro-batch. Watermarks are updated last, so a replay uses the same values.

        Duplicate rows share a cycle. Each output batch is labelled with its last cycle, so
        deduplication only reads the batches that end at or after this batch's first cycle.
        """
        posts, metrics = materialize_and_measure(
            batch.distinct(),
            first_cycle=F.min("cycle_no"),
            last_cycle=F.max("cycle_no"),
        )
        if not metrics["n_rows"]:
            return
        watermarks = Lookup.of(self._marks_by_cycle(posts))
        accepted_posts = watermarks.join_to(posts, ["account", "cycle_no"]).filter(
            "date >= since"
        )
        snapshot = self.passed.snapshot()
        overlapping_batches = [
            batch_dir
            for batch_dir, batch_label in zip(snapshot.batches, snapshot.labels)
            if int(batch_label.rpartition(_CYCLE_LABEL_SEPARATOR)[2])
            >= metrics["first_cycle"]
        ]
        existing_posts = self.passed.read_with_partitions(overlapping_batches)
        existing_posts = existing_posts.filter(
            col("cycle_no") >= metrics["first_cycle"]
        )
        _, new_posts = split_known_keys(
            accepted_posts, existing_posts, ACCEPTED_POSTS.key
        )
        self.passed.append_once(
            new_posts,
            f"{label}{_CYCLE_LABEL_SEPARATOR}{metrics['last_cycle']}",
            snapshot,
        )
        self.marks.append_once(
            last_per_group(watermarks.rows, ["account"], ["cycle_no"]), label
        )

    def _marks_by_cycle(self, posts: DataFrame) -> DataFrame:
        """Compute the watermark for each account and cycle as a running maximum of post dates.

        Rejected posts are older than the watermark, so including them does not affect the result.
        """
        dates = posts.select("account", "cycle_no", col("date").alias("latest"))
        cycles = (
            dates.unionByName(self.marks.read(), allowMissingColumns=True)
            .groupBy("account", "cycle_no")
            .agg(F.max("since").alias("since"), F.max("latest").alias("latest"))
        )
        cycle_window = Window.partitionBy("account").orderBy(
            asc_nulls_first("cycle_no")
        )
        preceding_window = cycle_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_max = F.max(greatest("since", "latest")).over(preceding_window)
        initial_watermark = coalesce(
            F.max("since").over(cycle_window), lit(INITIAL_WATERMARK)
        )
        return cycles.withColumn("since", greatest(initial_watermark, preceding_max))
