"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a share of the corpus by its weight. A source whose target
exceeds its size is repeated in complete passes first; the rest of the target is
filled with documents drawn by exponential keys: each document gets the key
``-ln(u) / quality`` with ``u`` uniform in (0, 1), and those with the smallest keys
are taken until their sizes reach the budget. Documents of higher quality tend to
have smaller keys. ``u`` is a hash of the id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_pnl.llm.rows import ROW, text_or_empty, with_row_key
from spark_pnl.session import staged

MAX_REPEATS = 3
KEY_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_quality(text: Column) -> Column:
    """Share of letters, digits and white space in a text, at least 0.05.

    Prose scores close to 1; tables of symbols and other debris score lower.
    """
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(plain, F.length(text)), F.lit(1.0)))


def rank_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources in code point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + F.lit(1.0))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    Targets share the total size by weight but stop at ``max_repeats`` times the
    source's size; what is cut is shared by weight among the others until none is
    above. Ordered by size for its weight, the sources that stop come first, so
    running sums over the few source rows find them in one pass.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    stops = sources.withColumn("_level", level).withColumn("_stops", cap <= F.col("_level") * F.col("weight"))
    free = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("_stops"), cap)).over(everything), F.lit(0.0)
    )
    per_weight = F.try_divide(free, F.sum(F.when(~F.col("_stops"), F.col("weight"))).over(everything))
    return stops.withColumn(
        "target", F.when(F.col("_stops"), cap).otherwise(per_weight * F.col("weight"))
    ).drop("_level", "_stops")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality=text_quality,
    weights=rank_weights,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes; one result row per input row.

    Columns: ``_row_key``, ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words for its source), ``epochs`` (complete passes over the source),
    ``part`` (words taken once more) and ``taken`` (all words, repeats counted).
    The document at which the budget ends gives only the words still missing, so a
    source meets its target to the word. Empty and NULL texts have size 0 and give
    nothing; NULL is a source of its own; repeated rows are drawn one by one. An
    empty table gives an empty result. Other columns of ``docs`` are ignored.

    Running sums are two-level: the keys of a source are cut into buckets, whose
    sizes are summed first, so a source with a third of all rows is spread over
    thousands of window partitions.
    """
    text = text_or_empty(text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
    sized = with_row_key(docs).select(
        ROW, F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(text).alias("size"), (-F.log(uniform) / quality(text)).alias("key"),
    )
    # keys are about 1 in a source of quality 1 and 20 in one of quality 0.05; both spread well
    bucket = F.floor(F.col("key") / (F.col("key") + F.lit(4.0)) * F.lit(KEY_BUCKETS)).cast("int")
    sized = staged(sized.withColumn("bucket", bucket), "mix-sizes")

    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(weights(sources), max_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select(F.col("b.source").alias("b_source"), F.col("bucket").alias("b_bucket"), "start", "source_size", "target")
    )
    within = (
        Window.partitionBy("source", "bucket").orderBy("key", "doc_id", ROW).rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("bucket") == F.col("b_bucket"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    budget = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    left = budget - F.col("start") - F.col("before")
    part = F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")
    return placed.withColumn("epochs", epochs).withColumn("part", part).select(
        ROW, "doc_id", "source", "size", "source_size", "target", "epochs", "part",
        (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
    )


def mixed_rows(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, as often as it takes them, with the columns of ``docs``.

    ``docs`` carries ``_row_key``. Documents stay whole: the one that the mix takes in
    part comes once more if that is nearer to the target of its source, else not.
    """
    times = (F.col("epochs") + (F.col("part") * 2 >= F.greatest("size", F.lit(1))).cast("long")).cast("int")
    picked = mix.where("taken > 0").select(ROW, times.alias("_mix_times")).where("_mix_times > 0")
    return (
        docs.join(picked, ROW)
        .withColumn("_mix_times", F.explode(F.sequence(F.lit(1), F.col("_mix_times"))))
        .drop(ROW, "_mix_times")
    )
