"""Checks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def require_unique(df: DataFrame, key: str | list[str], table: str) -> None:
    """Raise when ``key`` repeats in a reference table: a join would multiply money."""
    keys = [key] if isinstance(key, str) else key
    dup = df.groupBy(*keys).count().filter("count > 1").limit(5).collect()
    if dup:
        raise ValueError(f"{table}: repeated key {keys}: {[tuple(r)[:-1] for r in dup]}")


def tasks_for(rows: DataFrame, rows_a_task: int = 500_000) -> int:
    """Into how many partitions to deal ``rows`` so that the memory of a task doesn't grow
    with the table: about ``rows_a_task`` in each, and one for every core at least."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // rows_a_task)
