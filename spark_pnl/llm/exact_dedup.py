"""Exact deduplication of texts with a sharded cuckoo-filter index.

Texts are equal when they are identical after white space (space, tab, line feed,
vertical tab, form feed, carriage return) is removed; they are compared by the
SHA-256 digest of what remains. The index lives in shards, chosen by digest. Each
shard holds a cuckoo filter of short fingerprints and, behind it, the full digests
of its live texts. A filter miss proves that a text is new; a hit is verified
against the stored digests. A filter that overflows is rebuilt at twice the size
from those digests. Digests can be withdrawn again, after which the same text
counts as new. The index finds the copies: a text reaches its shard once for each
part of the input that holds it, and every time but the first is a verified hit.
Shards that outgrow a task are split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_pnl.llm.rows import ROW, text_or_empty, with_row_key
from spark_pnl.session import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
DIGESTS_PER_SHARD = 50_000
# Parts of the input within which copies are counted before they go to the index.
INPUT_PARTS = 1024
SLOTS = 4
MAX_KICKS = 200

INDEX_SCHEMA = (
    "shard int, digest string, n_rows long, n_chars long, keep_id long, "
    "file long, at long, filter binary"
)
INDEX_TYPES = {
    "shard": pa.int32(), "digest": pa.string(), "n_rows": pa.int64(), "n_chars": pa.int64(),
    "keep_id": pa.int64(), "file": pa.int64(), "at": pa.int64(), "filter": pa.binary(),
}


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each key may lie in one of two buckets."""

    def __init__(self, n_buckets: int = 16, table: np.ndarray | None = None):
        self.table = np.zeros((n_buckets, SLOTS), "<u2") if table is None else table
        self.mask = len(self.table) - 1

    @staticmethod
    def of(keys: list[int]) -> "CuckooFilter":
        """A filter that holds all ``keys``, doubled in size until they fit."""
        size = 16
        while size * SLOTS * 0.9 < len(keys):
            size *= 2
        while True:
            built = CuckooFilter(size)
            if all(built.insert(k) for k in keys):
                return built
            size *= 2

    def places(self, key: int) -> tuple[int, int, int]:
        """Fingerprint and both buckets; either bucket follows from the other."""
        mark = (key >> 48) or 1
        first = key & self.mask
        return mark, first, self.other(first, mark)

    def other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def contains(self, key: int) -> bool:
        mark, a, b = self.places(key)
        return mark in self.table[a] or mark in self.table[b]

    def insert(self, key: int) -> bool:
        """False when no slot could be freed; the filter must then be rebuilt."""
        mark, a, b = self.places(key)
        for bucket in (a, b):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = b
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self.other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, key: int) -> bool:
        mark, a, b = self.places(key)
        for bucket in (a, b):
            at = np.flatnonzero(self.table[bucket] == mark)
            if len(at):
                self.table[bucket, at[0]] = 0
                return True
        return False


def _key(digest: str) -> int:
    return int(digest[:16], 16)


def _order(n_chars: int, keep_id: int | None, file: int, at: int) -> tuple:
    """Longest original text first, then the smallest id (NULL last), then the earliest row."""
    return -n_chars, keep_id is None, keep_id or 0, file, at


def update_shard(rows: pa.Table) -> pa.Table:
    """Apply one shard's changes to its stored state; both arrive in ``rows``.

    Stored state: one row with the filter and one for each live digest, with
    ``change`` NULL. Without a stored filter, one is built from the live digests.
    Changes: -1 withdraws a text, 1 adds rows of one; withdrawals come first.
    """
    live: dict[str, tuple[int, tuple]] = {}
    index, changes = None, []
    for r in rows.to_pylist():
        best = (r["n_chars"], r["keep_id"], r["file"], r["at"])
        if r["change"] is not None:
            changes.append((r["change"], r["digest"], r["n_rows"], best))
        elif r["filter"] is not None:
            index = CuckooFilter(table=np.frombuffer(r["filter"], "<u2").reshape(-1, SLOTS).copy())
        else:
            live[r["digest"]] = (r["n_rows"], best)
    index = index or CuckooFilter.of([_key(d) for d in live])
    for change, digest, n_rows, best in sorted(changes, key=lambda c: c[:2]):
        key = _key(digest)
        known = live.get(digest) if index.contains(key) else None
        if change < 0:
            if known:
                index.delete(key)
                del live[digest]
        elif known:
            live[digest] = (known[0] + n_rows, min(best, known[1], key=lambda b: _order(*b)))
        else:
            live[digest] = (n_rows, best)
            if not index.insert(key):
                index = CuckooFilter.of([_key(d) for d in live])
    shard = rows["shard"][0].as_py()
    out = [(shard, d, n, *best, None) for d, (n, best) in live.items()]
    out.append((shard, None, None, None, None, None, None, index.table.tobytes()))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), INDEX_TYPES.values())], list(INDEX_TYPES))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``_row_key``, ``doc_id``, ``digest`` (hex) and ``n_chars`` of the whole text."""
    text = text_or_empty(text_col)
    return with_row_key(docs).select(
        ROW,
        F.col(id_col).cast("long").alias("doc_id"),
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
    )


def update_index(
    added: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None, shards: int | None = None
) -> DataFrame:
    """Add the texts of ``added`` (rows of :func:`text_digests`) to ``index``.

    ``withdrawn`` holds digests to delete first. ``shards`` sets the number of
    shards of a new index (by default one for 50,000 rows). When an index comes to
    hold more than that, its shards are split in two, as often as needed, and their
    filters are rebuilt from the stored digests. Copies are counted within each of
    1,024 parts of the input files before the shuffle, so a text that fills a third of
    the corpus reaches its shard as that many rows at most. Returns the new index.
    """
    def shard(n: int) -> Column:
        return F.pmod(F.conv(F.substring("digest", 17, 8), 16, 10).cast("long"), F.lit(n)).cast("int")

    if index is not None:
        had, n_live = index.agg(F.max("shard") + 1, F.count("digest")).first()
        shards, rows = had, n_live + added.count()
        while shards * DIGESTS_PER_SHARD < rows:
            shards *= 2
        if shards > had:
            index = index.where("digest IS NOT NULL").withColumn("shard", shard(shards))
    elif not shards:
        shards = max(16, -(-added.count() // DIGESTS_PER_SHARD))
    at = shard(shards)
    summed = added.groupBy("digest", F.pmod(f"{ROW}.file", F.lit(INPUT_PARTS)).alias("part")).agg(
        F.count("*").alias("n_rows"),
        F.min(
            F.struct(
                (-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", f"{ROW}.file", f"{ROW}.at"
            )
        ).alias("best"),
    )
    change = summed.select(
        at.alias("shard"), "digest", "n_rows", (-F.col("best.n")).alias("n_chars"), F.col("best.doc_id").alias("keep_id"),
        "best.file", "best.at", F.lit(None).cast("binary").alias("filter"), F.lit(1).alias("change"),
    )
    if withdrawn is not None:
        none = F.lit(None).cast("long")
        change = change.unionByName(
            withdrawn.select("digest").distinct().select(
                at.alias("shard"), "digest", none.alias("n_rows"), none.alias("n_chars"), none.alias("keep_id"),
                none.alias("file"), none.alias("at"), F.lit(None).cast("binary").alias("filter"), F.lit(-1).alias("change"),
            )
        )
    if index is not None:
        change = change.unionByName(index.withColumn("change", F.lit(None).cast("int")))
    return change.groupBy("shard").applyInArrow(update_shard, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays; one result row per input row.

    Columns: ``_row_key`` (identity of the input row), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``. NULL text counts as empty, and all
    empty texts are equal. The row with the most characters in its original text
    stays, then the smallest id (NULL last), then the earliest row, so exactly one
    row of a group stays even when ids are NULL or repeated. An empty table gives
    an empty result; further columns of ``docs`` are ignored.
    """
    digests = staged(text_digests(docs, id_col, text_col), "text-digests")
    live = update_index(digests).where("digest IS NOT NULL").select(
        "digest", "keep_id", F.col("n_rows").alias("group_size"), F.struct("file", "at").alias("keep_row")
    )
    return digests.join(live, "digest").select(
        ROW, "doc_id", "keep_id", "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
