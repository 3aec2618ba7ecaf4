"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its 300 most frequent runs of one to three
letters, word edges included. The same list is made of a document, and the distance
to a language is the sum of how far each run is out of its place there; runs that a
profile lacks count as far as possible. The language at the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_pnl.llm.encoding import byte_batches
from spark_pnl.llm.rows import text_or_empty

PROFILE = 300
MAX_TRAINING_TEXTS = 3_000
CHUNK = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its own number if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], "u8")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a whole text, as numbers, and how often each occurs."""
    grams, counts = [], []
    for at in range(0, max(1, len(text)), CHUNK):
        raw = f" {text[max(0, at - 1) : at + CHUNK]} ".lower().encode("utf-32-le", "replace")
        c = _letters()[np.frombuffer(raw, "<u4")]
        c = c[np.append(True, (c[1:] > 0) | (c[:-1] > 0))]  # one mark between words
        two = c[:-1] << np.uint64(21) | c[1:]
        three = (two[:-1] << np.uint64(21) | c[2:])[c[1:-1] > 0]
        found, n = np.unique(np.concatenate([c[c > 0], two[len(two) * (len(c) < 2) :], three]), return_counts=True)
        grams.append(found)
        counts.append(n)
    if len(grams) == 1:
        return grams[0], counts[0]
    found, places = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(places, np.concatenate(counts)).astype("i8")


def top_grams(text: str, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first; ties by number."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches, "text"):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            grams, counts = gram_counts("\n".join(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype("i8")), pa.array(counts)], ["lang", "gram", "n"]
            )


def language_profiles(
    texts: DataFrame, text_col: str = "text", lang_col: str = "lang",
    size: int = PROFILE, max_texts: int = MAX_TRAINING_TEXTS,
) -> dict[str, np.ndarray]:
    """Profiles of all languages in ``texts``: ``size`` n-grams each, in order.

    A language with more than ``max_texts`` texts is learned from a sample of about
    that many, drawn by a hash of the text. Rows without a language are left out.
    """
    rows = texts.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), text_or_empty(text_col).alias("text")
    )
    share = rows.groupBy("lang").agg((F.lit(float(max_texts)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    counts = (
        rows.join(F.broadcast(share), "lang").where(drawn).select("lang", "text")
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, "u8") for lang, grams in profiles.items()}


def out_of_place(grams: np.ndarray, profile: np.ndarray, order: np.ndarray, size: int = PROFILE) -> float:
    """Mean distance between the places of ``grams`` here and in ``profile``, 0 to 1.

    ``order`` sorts ``profile``.
    """
    at = np.minimum(np.searchsorted(profile, grams, sorter=order), len(profile) - 1)
    places = order[at]
    known = profile[places] == grams
    return float(np.where(known, np.abs(places - np.arange(len(grams))), size).mean() / size)


def _predict(batches: Iterator[pa.RecordBatch], profiles: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    ordered = [(lang, p, np.argsort(p)) for lang, p in sorted(profiles.items())]
    for batch in byte_batches(batches, "text"):
        langs, scores = [], []
        for text in batch["text"].to_pylist():
            grams = top_grams(text)
            if not len(grams) or not ordered or not any(map(str.isalpha, text)):
                langs.append("und")
                scores.append(0.0)
                continue
            distance, lang = min((out_of_place(grams, p, o), lang) for lang, p, o in ordered)
            langs.append(lang)
            scores.append(1.0 - distance)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
            [*batch.schema.names[:-1], "lang_pred", "score"],
        )


def identify_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (1 at the profile itself) for every row.

    The whole text is read. NULL, empty and letterless texts give ``und`` with score
    0; between equal distances the language first in the alphabet wins; repeated rows
    get equal results, an empty table gives an empty result, and other columns of
    ``docs`` are ignored. There is no shuffle: the profiles, a few hundred numbers a
    language, travel with the tasks.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _predict(b, profiles), f"doc_id {id_type}, lang_pred string, score double")
