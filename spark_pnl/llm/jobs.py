"""Corpus jobs over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_pnl.llm import (
    exact_dedup, language_id, near_dedup, packing, personal_data, source_mix, token_counts, token_files, toxicity, url_rules, vector_dedup,
)
from spark_pnl.llm.rows import ROW
from spark_pnl.session import new_run_dir
from spark_pnl.sources.tables import read_table

TOKEN_LIMIT = 1024

# Host, path and verdict of the address rules that the page job applies.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(count: int):
    """Number from 0 to ``count`` - 1 that a document's id gives; it sets test rows apart."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the three folds that are not held out."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    profiles = language_id.language_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, base: str) -> toxicity.ToxicityModel:
    """A model from the labels of the four folds that are not held out."""
    return toxicity.train_toxicity(
        read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "labels").where(fold(5) != 0)
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return toxicity.score_toxicity(docs, toxicity_model(spark, base)).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links, groups and the vector that stays for every embedding."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, base, "embeddings")).drop(ROW)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies of every document, and whether it stays."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return near_dedup.near_duplicates(docs).drop(ROW)


def write_and_read_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files, read the files back and describe each document."""
    folder = new_run_dir(spark, "token-files")
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and describe each piece."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page address by :data:`URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base, "pages", ["page_id", "url"]), rules).drop(ROW)


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for every document, by equal text."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return exact_dedup.exact_duplicates(docs).drop(ROW)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document in a mix of all sources at weights 1, 2, 3, repeating."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "source"])
    return source_mix.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs", "part"
    )


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: how much of each kind has a known form, a digest
    of these spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, base, "documents", ["doc_id", "text"]))
    counts = [personal_data.count_kind("known", k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_list(F.col("known")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )
