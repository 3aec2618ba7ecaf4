"""Incremental refresh: resent deliveries replace the version they supersede.

A *period* (for the ledger: source, normalised scenario and month) or a
*workbook* (a source) is current at its newest arrival time. The stored table
keeps exactly the rows of that newest delivery per key.

Applying a batch of deliveries:

1. find the keys the batch touches and the partitions they live in;
2. compute each touched key's newest arrival over stored and incoming rows
   (small aggregates joined back on the key);
3. build the new contents of the touched partitions: untouched keys' stored
   rows plus, for touched keys, the rows of the newest delivery. Every stored
   row carries the id of the batch that brought it: when one delivery arrives in
   several batches, each adds its rows, and a batch applied again replaces only
   its own;
4. write those contents to a staging folder, then overwrite only their partitions
   in the table with dynamic partition overwrite (Spark stages and moves files on
   commit), and record the batch in a progress log.

The result depends only on which deliveries were applied, not on their order
or batching, and re-applying a batch after a stop changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_scenario
from .common import tasks_for

PERIOD_KEY = ["source", "scenario", "month_end_date"]
LEDGER_COLUMNS = [
    "posting_id", "load_id", "source", "loaded_at", "month_end_date", "scenario",
    "entity", "cost_center", "product", "account_code", "amount", "memo",
]


def _null_safe_join_cond(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def current_versions(rows: DataFrame, key: list[str], version: str = "loaded_at") -> DataFrame:
    """Rows whose ``version`` equals the newest version of their key (NULL key
    parts are values). The newest version per key is an aggregate joined back,
    so a hot key never gathers its rows in one window partition. A hash join needs
    only the keys in memory, where a merge join would sort all rows."""
    newest = rows.groupBy(*key).agg(F.max(version).alias("_newest")).hint("shuffle_hash")
    n = newest.alias("n")
    r = rows.alias("r")
    cond = _null_safe_join_cond(r, n, key) & (F.col(f"r.{version}") == F.col("n._newest"))
    return r.join(n, cond, "left_semi")


def normalize_deliveries(gl: DataFrame) -> DataFrame:
    """Ledger lines with the scenario normalised (the period key uses it)."""
    return gl.select(*[norm_scenario("scenario").alias(c) if c == "scenario" else F.col(c) for c in LEDGER_COLUMNS])


def refresh_periods(gl: DataFrame) -> DataFrame:
    """The current ledger: for every period, the lines of its newest delivery."""
    return current_versions(normalize_deliveries(gl), PERIOD_KEY)


def _write_partitions(staged: DataFrame, table: str, partition_cols: list[str]) -> None:
    """Overwrite ``table`` with the staged rows. The writer sorts all rows of a task, so
    they are dealt out by partition first, a large partition to several tasks."""
    dealt = staged.repartitionByRange(tasks_for(staged), *partition_cols, F.xxhash64(*staged.columns))
    dealt.write.mode("overwrite").partitionBy(*partition_cols).parquet(table)


def _stage_and_overwrite(new_parts: DataFrame, table: str, partition_cols: list[str], staging: str) -> None:
    spark = new_parts.sparkSession
    new_parts.write.mode("overwrite").parquet(staging)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _write_partitions(spark.read.parquet(staging), table, partition_cols)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:  # a missing path is the only expected failure
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


BATCH = "applied_batch"


def content_id(rows: DataFrame) -> str:
    """An id that the same rows always give, for batches that have no name."""
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}-{found[1] or 0}"


def in_partitions(rows: DataFrame, part_cols: list[str]) -> Column:
    """A filter on the partitions that ``rows`` fall into, written out as values.

    There are at most as many as the table has partitions. Written out, they let the
    scan skip all other folders; NULL is a value of its own.
    """
    *outer, last = part_cols
    found: dict[tuple, list] = {}
    for r in rows.select(*part_cols).distinct().collect():
        found.setdefault(tuple(r[c] for c in outer), []).append(r[last])
    either = F.lit(False)
    for values, lasts in found.items():
        known = [v for v in lasts if v is not None]
        cond = F.col(last).isin(known) if known else F.lit(False)
        if len(known) < len(lasts):
            cond = cond | F.col(last).isNull()
        for c, v in zip(outer, values):
            cond = (F.col(c).isNull() if v is None else F.col(c) == v) & cond
        either = either | cond
    return either


def apply_deliveries(
    incoming: DataFrame,
    table: str,
    key: list[str],
    partitions: dict[str, Column],
    staging_root: str,
    version: str = "loaded_at",
    batch_id: str | None = None,
    again_from: Column | None = None,
) -> str:
    """Apply one batch of deliveries to the versioned table at ``table``.

    ``partitions`` names the partition columns and the expressions deriving them
    from a row (year of the month and a source bucket for the ledger, a source
    bucket for workbooks); only partitions holding a touched key are rewritten.
    ``batch_id`` must be the same when a batch is applied again; by default it
    follows from the batch's rows. Rows that ``again_from`` selects come again with this
    batch, whichever one brought them first. Returns the staging folder used.
    """
    spark = incoming.sparkSession
    batch_id = batch_id or content_id(incoming)
    inc = incoming.withColumns({**partitions, BATCH: F.lit(batch_id)})
    part_cols = list(partitions)
    cols = inc.columns
    staging = os.path.join(staging_root, f"stage-{uuid.uuid4().hex}")
    if not _table_exists(spark, table):
        current_versions(inc, key, version).write.mode("overwrite").parquet(staging)
        _write_partitions(spark.read.parquet(staging), table, part_cols)
        return staging
    stored = spark.read.parquet(table).select(*cols)
    stored_touched = stored.where(in_partitions(inc, part_cols))
    if again_from is not None:
        stored_touched = stored_touched.where(~F.coalesce(again_from, F.lit(False)))
    inc_newest = inc.groupBy(*key).agg(F.max(version).alias("_inc_newest"))
    st_newest = stored_touched.groupBy(*key).agg(F.max(version).alias("_st_newest"))
    # Stored rows survive when their key is untouched, the store is newer, or another
    # batch brought them as part of the same delivery.
    s, i = stored_touched.alias("s"), inc_newest.alias("i")
    keep_stored = s.join(i, _null_safe_join_cond(s, i, key), "left").where(
        F.col("i._inc_newest").isNull()
        | (F.col(f"s.{version}") > F.col("i._inc_newest"))
        | ((F.col(f"s.{version}") == F.col("i._inc_newest")) & (F.col(f"s.{BATCH}") != batch_id))
    ).select(*[F.col(f"s.{c}") for c in cols])
    # Incoming rows survive when they are their key's newest and not older than the store.
    newest_inc = current_versions(inc, key, version)
    n, t = newest_inc.alias("n"), st_newest.alias("t")
    keep_inc = n.join(t, _null_safe_join_cond(n, t, key), "left").where(
        F.col("t._st_newest").isNull() | (F.col(f"n.{version}") >= F.col("t._st_newest"))
    ).select(*[F.col(f"n.{c}") for c in cols])
    _stage_and_overwrite(keep_stored.unionByName(keep_inc), table, part_cols, staging)
    return staging


PROGRESS = "batch_id string, after_micros long, upto_micros long, step string"


def record_progress(spark: SparkSession, log_path: str, batch: tuple[str, int | None, int], step: str) -> None:
    """Log that a batch (id and the arrival times it covers) is ``planned`` or ``done``."""
    spark.createDataFrame([(*batch, step)], PROGRESS).coalesce(1).write.mode("append").parquet(log_path)


def logged_batches(spark: SparkSession, log_path: str) -> tuple[int | None, list[tuple[str, int | None, int]]]:
    """The arrival time up to which all batches are done, and those planned but not done."""
    if not _table_exists(spark, log_path):
        return None, []
    rows = spark.read.schema(PROGRESS).parquet(log_path).collect()
    done = {r["batch_id"] for r in rows if r["step"] == "done"}
    planned = {tuple(r)[:3] for r in rows if r["batch_id"] not in done}
    return max((r["upto_micros"] for r in rows if r["step"] == "done"), default=None), sorted(planned, key=lambda b: b[2])


def source_bucket(n_buckets: int = 64) -> Column:
    """Partition value of a source: a stable hash bucket, so thousands of sources
    share a bounded number of partitions."""
    return F.pmod(F.xxhash64("source"), F.lit(n_buckets)).cast("int")


def ledger_partitions(n_buckets: int = 32) -> dict[str, Column]:
    """Partitions of the current ledger: the year of the month, then a bucket of
    the delivering source. A batch only ever writes the years it touches, and
    inside them only the buckets of its sources, so a resent period rewrites a
    small slice of a year instead of all of it."""
    return {"year": F.year("month_end_date"), "source_bucket": source_bucket(n_buckets)}


def workbook_partitions(n_buckets: int = 64) -> dict[str, Column]:
    """Partitions of the current workbook grid: a bucket of the source."""
    return {"source_bucket": source_bucket(n_buckets)}


# DuckDB statements over views of the stored tables, stating the same results.
REFRESH_PERIODS_SQL = """
WITH g AS (SELECT * REPLACE (upper(trim(scenario, ' ')) AS scenario) FROM gl_postings),
m AS (SELECT source, scenario, month_end_date, max(loaded_at) AS newest FROM g GROUP BY ALL)
SELECT g.posting_id, g.load_id, g.source, g.loaded_at, g.month_end_date, g.scenario, g.entity, g.cost_center,
  g.product, g.account_code, g.amount, g.memo
FROM g JOIN m ON g.source = m.source AND g.scenario = m.scenario
  AND g.month_end_date IS NOT DISTINCT FROM m.month_end_date AND g.loaded_at = m.newest
"""

REFRESH_WORKBOOKS_SQL = """
SELECT source, sheet, sheet_idx, row_idx, cells, loaded_at FROM sheet_cells s
WHERE loaded_at = (SELECT max(loaded_at) FROM sheet_cells t WHERE t.source = s.source)
"""
