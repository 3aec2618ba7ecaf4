"""Session settings and the shared working folder.

Jobs that stage files, checkpoint lineage or keep streaming state use the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting (a laptop or a test) gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small
# shuffled sides, skew splitting, partition coalescing), UTC and ANSI mode.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "spark_pnl", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staging and checkpoints, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new scratch folder, which is then
    recorded in the session so later jobs of the same run reuse it. A cluster
    session without the setting is an error: machine-local folders are not shared
    between executors and vanish when an executor is lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="spark_pnl-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of :func:`work_dir` for one run of one job."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh folder of the shared working
    folder and return it read back.

    Multi-step jobs use this for inputs they read many times (the current
    workbook grid, per-sheet header tables): the plan then scans compact
    columnar files instead of recomputing the input's whole lineage at every
    use, and a lost executor recomputes from the staged files.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
