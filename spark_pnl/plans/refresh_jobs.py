"""Refresh jobs: apply ledger deliveries and workbook versions in arrival order.

Deliveries are cut into arrival-time batches (boundaries from approximate
quantiles of ``loaded_at``, a few numbers on the driver) and applied one after
another to a versioned table. With a folder of its own (``root``) a job can run
again: it finishes the batch it was stopped in and goes on with what arrived since.
Without one it starts from nothing in a new folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality, refresh
from ..session import new_run_dir
from ..sources.tables import gl_postings, sheet_cells

GRID_COLUMNS = ["source", "sheet", "sheet_idx", "row_idx", "cells", "loaded_at"]


def arrival_cuts(df: DataFrame, n_batches: int, after: int | None = None) -> list[int]:
    """Upper ends, in microseconds, of ``n_batches`` consecutive arrival ranges of the
    rows that arrived later than ``after``; the last one is the newest arrival."""
    micros = F.unix_micros("loaded_at")
    new = df.where(arrived(after, None)).select(micros.alias("t"))
    newest = new.agg(F.max("t")).first()[0]
    if newest is None:
        return []
    probs = [i / n_batches for i in range(1, n_batches)]
    inner = new.select(F.col("t").cast("double")).approxQuantile("t", probs, 0.001) if probs else []
    return sorted({int(c) for c in inner if c < newest} | {newest})


def arrived(after: int | None, upto: int | None) -> Column:
    """Arrival later than ``after`` and not later than ``upto``, as bounds that reach the scan."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("loaded_at") > F.timestamp_micros(F.lit(after)))
    if upto is not None:
        cond = cond & (F.col("loaded_at") <= F.timestamp_micros(F.lit(upto)))
    return cond


def arrival_batches(df: DataFrame, n_batches: int) -> list[Column]:
    """Filters cutting ``df`` into ``n_batches`` consecutive arrival-time ranges."""
    cuts = arrival_cuts(df, n_batches)
    return [arrived(lo, hi) for lo, hi in zip([None, *cuts], cuts)]


def apply_in_batches(
    spark: SparkSession,
    deliveries: DataFrame,
    root: str,
    key: list[str],
    partitions: dict,
    n_batches: int = 3,
    after_batch=None,
) -> str:
    """Apply ``deliveries`` to ``root/table`` in arrival order, logging progress
    under ``root/_progress``; returns the table folder.

    A run in the same folder first repeats a batch that was planned but not
    finished, with the arrival times it had, and then goes on from the newest time of
    all finished batches. Another file of a delivery may have come with just that time,
    so each batch starts at the time at which the one before it ended, and replaces the
    stored rows of that time.
    """
    table = os.path.join(root, "table")
    log = os.path.join(root, "_progress")
    done, batches = refresh.logged_batches(spark, log)
    reached = max([b[2] for b in batches] + ([done] if done is not None else []), default=None)
    cuts = arrival_cuts(deliveries, n_batches, reached and reached - 1)
    batches += [(f"from-{lo}-upto-{hi}", lo, hi) for lo, hi in zip([reached, *cuts], cuts)]
    for batch in batches:
        batch_id, after, upto = batch
        refresh.record_progress(spark, log, batch, "planned")
        refresh.apply_deliveries(
            deliveries.where(arrived(after and after - 1, upto)), table, key, partitions, os.path.join(root, "_staging"),
            batch_id=batch_id, again_from=F.col("loaded_at") == F.timestamp_micros(F.lit(after)) if after else None,
        )
        if after_batch is not None:
            after_batch(spark.read.parquet(table), batch_id)
        refresh.record_progress(spark, log, batch, "done")
    return table


# Refresh time stamped on the coverage written after each batch.
COVERAGE_REFRESHED_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def refresh_periods(spark: SparkSession, base: str, n_batches: int = 3, root: str | None = None) -> DataFrame:
    """The current ledger after applying every delivery in arrival order; the
    coverage report is rewritten after each batch."""
    root = root or new_run_dir(spark, "ledger-refresh")

    def coverage(current: DataFrame, batch_id: str) -> None:
        quality.coverage_report(current, COVERAGE_REFRESHED_AT).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "append"
        ).parquet(os.path.join(root, "coverage"))

    deliveries = refresh.normalize_deliveries(gl_postings(spark, base))
    table = apply_in_batches(
        spark, deliveries, root, refresh.PERIOD_KEY, refresh.ledger_partitions(), n_batches, coverage
    )
    return spark.read.parquet(table).select(*refresh.LEDGER_COLUMNS)


def refresh_workbooks(spark: SparkSession, base: str, n_batches: int = 3, root: str | None = None) -> DataFrame:
    """The grid holding each source's latest workbook version after applying
    every version in arrival order."""
    root = root or new_run_dir(spark, "workbook-refresh")
    versions = sheet_cells(spark, base).select(*GRID_COLUMNS)
    table = apply_in_batches(spark, versions, root, ["source"], refresh.workbook_partitions(), n_batches)
    return spark.read.parquet(table).select(*GRID_COLUMNS)
