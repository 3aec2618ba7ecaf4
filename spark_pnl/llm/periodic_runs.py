"""Stretches of text that repeat themselves, such as looping output or copied lines.

A run is a stretch of words that repeats the same ``period`` words over and over. Its
copies overlap by a known number of words, so runs are found by seed and extend: a
window of words that comes again a period later is a seed, and the stretch on which
each word equals the one a period later is followed from there to both ends.

Periods are searched by their size, doubling from one search to the next, with windows
that are longer than the period but not longer than the least overlap. Such a window
comes again exactly one period later, so only neighbouring occurrences are paired,
however often a word is repeated. For each period the furthest word covered so far is
kept, and seeds before it are not followed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_pnl.llm.encoding import byte_batches
from spark_pnl.llm.rows import ROW, text_or_empty, with_row_key

MIN_LENGTH = 6
MIN_REPEATS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of repeated windows and how far ahead each comes again, for one size of period at a time.

    Windows double from one word on: two windows are equal when their halves are.
    Windows that occur once are set aside, as no longer window from there can repeat.
    """
    n = len(words)
    rank, open_, size = np.unique(words, return_inverse=True)[1].astype("i8"), np.arange(n), 1
    while len(open_):
        after = open_ + size
        second = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        whole = rank[open_] * (2 * n + 1) + second + 1
        order = np.argsort(whole, kind="stable")
        same = whole[order][1:] == whole[order][:-1]
        size *= 2
        if size >= 4:  # periods of 1 to 3 words, then 4 to 7, 8 to 15, ...
            at, again = open_[order[:-1][same]], open_[order[1:][same]]
            fits = (again - at < size) & (again - at >= (size // 2 if size > 4 else 1))
            yield at[fits], (again - at)[fits]
        rank[open_[order]] = np.cumsum(np.append(0, ~same))
        once = ~(np.append(False, same) | np.append(same, False))
        alone = open_[order[once]]
        rank[alone] = n + alone
        open_ = np.sort(open_[order[~once]])


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the word a period later."""
    total, width = 0, 16
    while True:
        places = at + step * np.arange(total, total + width)
        inside = places[(places >= 0) & (places + period < len(words))]
        differ = np.flatnonzero(words[inside] != words[inside + period])
        if len(differ):
            return total + int(differ[0])
        total += len(inside)
        if len(inside) < width:
            return total
        width *= 2


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text given by its words as numbers, in order.

    A run has at least ``min_length`` (5 or more) words and ``min_repeats`` (4 or more)
    periods, and no neighbouring word continues it. Its period is the smallest one it has.
    """
    runs, covered = [], {}
    for places, periods in seeds(words):
        order = np.lexsort((places, periods))
        places, periods = places[order], periods[order]
        first = np.ones(len(places), bool)
        first[1:] = (np.diff(places) != 1) | (np.diff(periods) != 0)
        for at, period in zip(places[first].tolist(), periods[first].tolist()):
            if at < covered.get(period, 0):
                continue
            start = at - _reach(words, at - 1, period, -1)
            end = at + _reach(words, at, period, 1)
            covered[period] = end
            length = end - start + period
            if length >= max(min_length, min_repeats * period):
                runs.append((start, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _run_rows(batches: Iterator[pa.RecordBatch], min_length: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches, "text"):
        cut = pc.ascii_split_whitespace(batch["text"])
        coded = cut.flatten().dictionary_encode()
        real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
        codes = coded.indices.to_numpy()[real]
        bounds = np.append(0, np.cumsum(real))[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        kept, found = np.ones(len(codes), bool), []
        for a, b in zip(bounds, bounds[1:]):
            runs = find_runs(codes[a:b], min_length, min_repeats) if b - a >= min_length else []
            for start, length, period in runs:
                kept[a + start + period : a + start + length] = False
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
        words = coded.dictionary.take(pa.array(codes[kept]))
        offsets = np.append(0, np.cumsum(kept))[bounds]
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(np.diff(bounds), pa.int64()), pa.array(found, pa.list_(RUN)), texts],
            [*batch.schema.names[:-1], "n_words", "runs", "collapsed"],
        )


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """The runs of every text, and the text without their repeats; one result row per input row.

    Columns: ``_row_key``, ``doc_id``, ``n_words``, ``runs`` (start and length in words,
    counted from 0, and period; by start, then period) and ``collapsed``: the words,
    joined by one space, without those that only repeat the first period of a run.
    Words are separated by ASCII white space and compared as written. NULL and empty
    texts have no words and no runs. Repeated rows give the same runs, an empty table
    gives an empty result, and other columns of ``docs`` are ignored. Texts are read
    whole and there is no shuffle.
    """
    rows = with_row_key(docs).select(ROW, F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda b: _run_rows(b, min_length, min_repeats),
        f"{ROW} struct<file:bigint,at:bigint>, doc_id {id_type}, n_words long, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line on each text of :func:`periodic_runs`: how many runs it has, the longest
    one (the first of equals; NULL without runs) with its repeats in thousandths, and
    digests of all runs and of the collapsed text."""
    run = lambda f: F.transform("runs", f)
    longest = F.try_element_at(
        F.array_sort(run(lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period")))),
        F.lit(1),
    )
    lines = run(lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
        (-F.col("_longest.n")).alias("length"), F.col("_longest.period").alias("period"),
        F.floor(-F.col("_longest.n") * 1000 / F.col("_longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
