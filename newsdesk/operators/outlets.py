"""Join outlet metadata to rows by account."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_outlets(
    df: DataFrame, outlets: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add outlet ``columns`` by exact match on account. An inner join drops unmatched accounts.

    The broadcast hint is deliberately omitted. Spark checks the stored outlet table's size and
    broadcasts it while it is small; beyond that, adaptive query execution splits skewed accounts.
    """
    return df.join(outlets.select("account", *columns), "account", how)
