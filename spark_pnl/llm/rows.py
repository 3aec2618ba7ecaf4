"""A stable identity for every row, also when document ids are NULL or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``, a struct that is unique for each row and the same in every scan.

    For stored tables it is the file (hashed) and the row's position in it, so a
    lost executor or another degree of parallelism changes nothing. Rows that come
    from no file are numbered as they are read.
    """
    try:
        keyed = df.select(
            "*",
            F.struct(
                F.xxhash64("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("at"),
            ).alias(ROW),
        )
    except AnalysisException:
        keyed = df.withColumn(
            ROW, F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("at"))
        )
    return keyed


def keep_rows(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose ``_row_key`` is in ``kept``, with their own columns only."""
    return keyed.join(kept.select(ROW), ROW, "left_semi").drop(ROW)


def text_or_empty(name: str = "text") -> Column:
    """The text column with NULL as empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
