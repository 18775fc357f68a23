"""Run the streaming reports on a live store, alongside its ingestion job."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from newsdesk.plans.store import Store
from newsdesk.sources.table import UpsertTable
from newsdesk.streaming import counts, runner
from newsdesk.streaming.bursts import BurstDetector
from newsdesk.streaming.country_report import CountryReport


class Monitors:
    """Maintains a store's daily counts, entity windows and posting bursts under its root folder.

    Monitors are tied to one version of the headline table. When restarted after compaction or
    retagging, they rebuild from the new version to avoid double-counting its rows.
    """

    def __init__(self, store: Store) -> None:
        spark = store.spark
        self.store = store
        self.version = store.headlines.snapshot().version
        self.root = f"{store.root}/monitors/of-version-{self.version}"
        self.daily_counts = CountryReport(store.outlets, self.root)
        self.entity_windows = UpsertTable(spark, self.root, counts.ENTITY_WINDOWS)
        self.burst_detector = BurstDetector(spark, self.root)

    def is_outdated(self) -> bool:
        return self.store.headlines.snapshot().version != self.version

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        headlines = self.store.headlines.read_stream(self.version)
        checkpoint_root = f"{self.root}/checkpoints"
        return [
            self.daily_counts.start(
                headlines, f"{checkpoint_root}/country_report", every
            ),
            counts.start_entity_windows(
                self.entity_windows,
                headlines,
                f"{checkpoint_root}/entity_windows",
                every,
            ),
            self.burst_detector.start(headlines, f"{checkpoint_root}/bursts", every),
        ]


def run_monitors(store: Store, every: str | None = None) -> Monitors:
    """Run the monitors, recreating them whenever the headline table version changes.

    Without ``every``, return the monitors for the latest version once they have caught up.
    """
    while True:
        monitors = Monitors(store)
        runner.await_all_streams(monitors.start(every), give_up=monitors.is_outdated)
        if not monitors.is_outdated():
            return monitors
