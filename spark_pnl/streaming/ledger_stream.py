"""Structured Streaming jobs over ledger deliveries and workbook versions.

Deliveries land as Parquet files in a folder; a file stream picks them up in
micro-batches of any size. Every sink write is idempotent (a period's or a
source's newest version replaces older ones; the KPI state is rewritten
whole), and progress is checkpointed, so a restart after a stop - even one
that replays the last micro-batch - neither loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, kpis, layout, refresh
from ..session import new_run_dir
from ..sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``."""
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(folder)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stream of the files of table ``name``: one file in ``base``, or a folder of part files."""
    path = table_path(base, name)
    files = spark.read.parquet(path).inputFiles()
    if files and os.path.basename(files[0]) == os.path.basename(path):
        return file_stream(spark, base, os.path.basename(path))
    return file_stream(spark, path, "*.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_refresh_periods(deliveries: DataFrame, root: str) -> str:
    """Keep the current ledger at ``root/table`` from a stream of deliveries;
    each resent period replaces its earlier version. Returns the table folder."""
    table = os.path.join(root, "table")

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh.apply_deliveries(
            refresh.normalize_deliveries(batch), table, refresh.PERIOD_KEY, refresh.ledger_partitions(),
            os.path.join(root, "_staging"), batch_id=f"stream-{batch_id}",
        )

    q = (
        deliveries.writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return table


def stream_kpi_pack(lines: DataFrame, root: str) -> str:
    """Maintain the monthly KPI sums at ``root/state`` while ledger lines stream in.

    The streaming aggregation keeps one state row per month (no watermark: a
    late line for an old month still updates it) and each trigger rewrites the
    small per-month table. :func:`read_kpi_pack` turns it into the pack.
    """
    state = os.path.join(root, "state")
    sums = kpis.scenario_kpi_sums(lines, ["month_end_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state)

    q = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return state


def read_kpi_pack(spark: SparkSession, state: str) -> DataFrame:
    """The KPI variance pack from the streamed per-month sums."""
    sums = spark.read.parquet(state)
    return kpis.pack_from_sums(sums, ["month_end_date"]).orderBy(F.col("month_end_date").asc_nulls_last())


def stream_statement_ingest(versions: DataFrame, root: str) -> str:
    """Turn a stream of whole workbook versions into long fact rows at
    ``root/fact``; a resent workbook replaces all rows of its source.

    Each micro-batch keeps each source's newest version, cleans and unpivots
    it, and applies the rows keyed by source (hash-bucket partitions). The
    newest version per source is also kept at ``root/versions`` so a version
    without statement rows still retires its source's older rows.
    """
    fact_table = os.path.join(root, "fact")
    version_table = os.path.join(root, "versions")
    staging = os.path.join(root, "_staging")

    def apply(batch: DataFrame, batch_id: int) -> None:
        grid = layout.latest_versions(batch)
        stamp = grid.groupBy("source").agg(F.max("loaded_at").alias("loaded_at"))
        refresh.apply_deliveries(
            stamp, version_table, ["source"], refresh.workbook_partitions(), staging,
            batch_id=f"v-{batch_id}",
        )
        fact = clean.statements_to_fact(clean.clean_statements(grid)).join(stamp, "source")
        refresh.apply_deliveries(
            fact, fact_table, ["source"], refresh.workbook_partitions(), staging, batch_id=f"f-{batch_id}"
        )

    q = (
        versions.writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return root


def read_statement_fact(spark: SparkSession, root: str) -> DataFrame:
    """The streamed long fact, restricted to each source's newest version."""
    fact = spark.read.parquet(os.path.join(root, "fact"))
    current = spark.read.parquet(os.path.join(root, "versions")).select("source", "loaded_at")
    return fact.join(current, ["source", "loaded_at"], "left_semi")


def new_stream_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one streaming job's sink and checkpoint."""
    return new_run_dir(spark, purpose)
