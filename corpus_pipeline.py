"""From raw documents to packed training sequences, in five stages.

Toxic documents go first; then equal texts and near copies are cut down to one
document each; what is left is mixed so that each source has its share, and packed
into sequences of tokens. Every stage reads what its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_pnl.llm import exact_dedup, jobs, near_dedup, packing, source_mix, toxicity
from spark_pnl.llm.rows import keep_rows, with_row_key
from spark_pnl.session import staged
from spark_pnl.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that score below 0.5; the labels under ``base`` train the model.

    Each document travels with its score, so nothing is shuffled or joined.
    """
    whole = docs.select("doc_id", "text", F.struct("*").alias("_document"))
    scored = toxicity.score_toxicity(whole, jobs.toxicity_model(spark, base), keep=("_document",))
    return scored.where("score < 0.5").select("_document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_rows(with_row_key(docs), exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_rows(with_row_key(docs), near_dedup.near_duplicates(docs).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or thin out the whole documents of each source to meet its share."""
    return source_mix.mixed_rows(with_row_key(docs), source_mix.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``, writing each result but the last."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
