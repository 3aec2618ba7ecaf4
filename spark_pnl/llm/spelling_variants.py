"""Groups of spelling variants: rare words one letter away from a much more frequent one.

Every word could have hundreds of neighbours, nearly all of which don't exist. So the
hashes of its edited forms are first looked up in Bloom filters of the vocabulary, one
for each word length, which every task holds. Only forms that a filter knows are
written out and joined with the vocabulary itself, which removes the filters' errors.

Two words that are one edit apart have the same length, or one is the other without a
letter. It is therefore enough to drop each letter once and to replace each by those
that come later in the alphabet; the join gives both directions. All hashes come from
one polynomial, in which an edit changes a few terms, and no edited word is built
before a filter knows its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_pnl.llm.encoding import byte_batches
from spark_pnl.llm.rows import text_or_empty
from spark_pnl.session import staged

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT, LEAD = 6, 5, 5
BITS_PER_WORD = 16
# All filters together have at most this many blocks of 64 bits (16 MB)
MAX_BLOCKS = 2**21
# Words of this length and longer share one filter
LONGEST = 40
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 2**64))


def _count_words(batches: Iterator[pa.RecordBatch], min_letters: int) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches, "text"):
        words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), f"[^{LETTERS}]+").flatten()
        counts = pc.value_counts(words)
        found = pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])
        yield found.filter(pc.greater_equal(pc.utf8_length(found["word"]), min_letters))


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough.

    Words are unbroken runs of Latin letters with A-Z in lower case. Each task counts
    its own texts first.
    """
    counted = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        lambda b: _count_words(b, min_letters), "word string, n long"
    )
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words by length: the length, their places in ``words`` and their letters as a table."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        joined = "".join(words.take(pa.array(at)).to_pylist())
        yield size, at, np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(len(at), size).astype("u8")


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, BASE, "u8")))


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and its four bits there."""
    x = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    bits = np.zeros(len(x), "u8")
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
    return (x & np.uint64(2**40 - 1)) % np.uint64(blocks), bits


def _filter_blocks(batches: Iterator[pa.RecordBatch], blocks: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, _, letters in _letters(batch["word"]):
            shard = min(size, LONGEST)
            block, bits = _place((letters * _powers(size)[:size]).sum(axis=1), blocks[shard])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(block), shard, "i4")), pa.array(block.astype("i8")), pa.array(bits.view("i8"))],
                ["shard", "block", "bits"],
            )


def vocabulary_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter for each word length, as blocks of 64 bits.

    A word has all its bits in one block. The filters never exceed :data:`MAX_BLOCKS`;
    a larger vocabulary only makes them say yes more often.
    """
    shard = F.least(F.length("word"), F.lit(LONGEST)).alias("shard")
    sizes = {r["shard"]: r["count"] for r in words.groupBy(shard).count().collect()}
    share = min(1.0, (MAX_BLOCKS - len(sizes)) * 64 / BITS_PER_WORD / max(1, sum(sizes.values())))
    blocks = {s: int(n * share) * BITS_PER_WORD // 64 + 1 for s, n in sizes.items()}
    found = (
        words.select("word").mapInArrow(lambda b: _filter_blocks(b, blocks), "shard int, block long, bits long")
        .groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    filters = {s: np.zeros(n, "u8") for s, n in blocks.items()}
    shards, block, bits = (found[c].to_numpy() for c in ("shard", "block", "bits"))
    for s, table in filters.items():
        table[block[shards == s]] = bits[shards == s].view("u8")
    return filters


def _known(hashes: np.ndarray, table: np.ndarray | None) -> np.ndarray:
    """Places of the hashes that a filter knows."""
    if table is None:
        return np.zeros(0, "i8")
    block, bits = _place(hashes, len(table))
    return np.flatnonzero(table[block] & bits == bits)


def _edited(batches: Iterator[pa.RecordBatch], filters: dict[int, np.ndarray], alphabet: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every word with those of its edited forms that the filters know."""
    for batch in batches:
        pairs: set[tuple[int, str]] = set()
        words = batch["word"].to_pylist()
        for size, at, letters in _letters(batch["word"]):
            powers = _powers(size)
            terms = letters * powers[:size]
            upto = np.cumsum(terms, axis=1)
            same, shorter = filters.get(min(size, LONGEST)), filters.get(min(size - 1, LONGEST))
            for i in range(size):
                rest = (upto[:, -1] - upto[:, i]) * INVERSE
                for row in at[_known(upto[:, i] - terms[:, i] + rest, shorter)].tolist():
                    pairs.add((row, words[row][:i] + words[row][i + 1 :]))
                change = (alphabet[None, :] - letters[:, i, None]) * powers[i]
                row, letter = np.nonzero(alphabet[None, :] > letters[:, i, None])
                hits = _known(upto[row, -1] + change[row, letter], same)
                for row, letter in zip(at[row[hits]].tolist(), alphabet[letter[hits]].tolist()):
                    pairs.add((row, words[row][:i] + chr(letter) + words[row][i + 1 :]))
        rows = pa.array([r for r, _ in pairs], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["word"].take(rows), batch["n"].take(rows), pa.array([w for _, w in pairs], pa.string())], ["word", "n", "near"]
        )


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``near`` and ``near_n``."""
    filters = words.sparkSession.sparkContext.broadcast(vocabulary_filters(words))
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c != ''").distinct()
    alphabet = np.array(sorted(ord(r["c"]) for r in letters.collect()), "u8")  # at most the letters of LETTERS
    edited = words.mapInArrow(lambda b: _edited(b, filters.value, alphabet), "word string, n long, near string")
    pairs = edited.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(
        F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )
    return pairs.select(F.inline(both))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it through ``word`` -> ``form``.

    Each step looks twice as far ahead as the one before. A form is always more
    frequent than its word, so there are no circles.
    """
    reached = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = staged(
            reached.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "word-roots"
        )


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, lead: int = LEAD
) -> DataFrame:
    """Every word of the vocabulary with the word it is probably a variant of.

    Columns: ``word``, ``form`` (its most frequent neighbour, if that occurs at least
    ``lead`` times as often, else NULL; the first in code-point order of equals),
    ``root`` (the end of the chain of forms, or the word itself), ``n``, ``n_near``
    (neighbours, 0 if none) and ``form_n``. Neighbours differ by exactly one inserted,
    dropped or replaced letter. Words have at least ``min_letters`` letters and
    ``min_count`` occurrences in all texts together. NULL and empty texts have no
    words, repeated rows count again, an empty table gives an empty result, and other
    columns of ``docs`` are ignored.
    """
    words = staged(word_counts(docs, text_col, min_letters, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    around = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.n") >= F.col("n") * lead
    found = staged(
        words.join(around, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("best.word")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
