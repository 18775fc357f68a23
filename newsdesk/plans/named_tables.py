"""Register a store's tables as temporary views for ad hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from newsdesk.plans.store import Store
from newsdesk.sources.table import Snapshot, Table

# Headline counts per country and UTC day, independent of the session time zone.
COUNTRY_HISTORY_SQL = """
    SELECT date_from_unix_date(int(floor(unix_seconds(date) / 86400))) AS day, country,
           count(*) AS n_headlines
    FROM headlines JOIN outlets USING (account)
    GROUP BY ALL
"""


class NamedTables:
    """Temporary views of ``headlines``, ``outlets`` and other store tables, with an optional prefix.

    ``headlines_by_day`` also exposes the UTC ``day`` column, which enables partition pruning.

    Each view reads one published snapshot, so it never exposes partial loads or duplicate rows,
    and running queries are isolated from writes. Views refresh whenever this process writes, so
    plain ``spark.sql`` stays current. :meth:`sql` also picks up writes from other processes.
    """

    def __init__(self, store: Store, prefix: str = "") -> None:
        self.store, self.prefix = store, prefix
        self._shown: dict[Table, Snapshot] = {}
        self._covered: dict[str, DataFrame | None] = {}
        self._lock = Lock()
        self._observers = {table: partial(self._show, table) for table in store.tables}
        self.refresh()
        for table, observer in self._observers.items():
            table.observers.append(observer)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Refresh the views and run a statement, binding ``parameters`` to ``:name`` markers."""
        self.refresh()
        return self.store.spark.sql(statement, args=dict(parameters or {}))

    def refresh(self) -> None:
        """Pick up commits from other jobs. Files are relisted only for tables that changed."""
        for table in self.store.tables:
            self._show(table)

    def close(self) -> None:
        """Drop the views and restore any they shadowed. Existing query results remain readable."""
        for table, observer in self._observers.items():
            table.observers.remove(observer)
        for name, shadowed_view in self._covered.items():
            self.store.spark.catalog.dropTempView(name)
            if shadowed_view is not None:
                shadowed_view.createTempView(name)

    def __enter__(self) -> NamedTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def _show(self, table: Table) -> None:
        """Refresh a table's views under a lock, since streams publish from their own threads."""
        with self._lock:
            if (snapshot := table.snapshot()) == self._shown.get(table):
                return
            if table.spec.day_of:
                by_day = table.read_with_partitions(snapshot.batches).drop(
                    "segment", "batch"
                )
                self._name(f"{table.spec.name}_by_day", by_day)
                self._name(table.spec.name, by_day.drop("day"))
            else:
                self._name(table.spec.name, table.read())
            self._shown[table] = snapshot

    def _name(self, name: str, df: DataFrame) -> None:
        spark, name = self.store.spark, self.prefix + name
        if name not in self._covered:
            view_exists = (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            )
            self._covered[name] = spark.table(name) if view_exists else None
        df.createOrReplaceTempView(name)
