"""Pack tokenized documents into training sequences of a fixed length.

Documents are dealt into random groups. A document longer than a sequence is cut
into full sequences and a rest. Within a group the pieces are placed by first-fit
decreasing: the longest piece first, each into the first sequence with room. A
tournament tree over the sequences' free room finds that sequence in logarithmic
time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_pnl.llm.encoding import byte_batches, encoder
from spark_pnl.llm.rows import ROW, text_or_empty, with_row_key

LENGTH = 2048
GROUP_TOKENS = 4_000_000


def first_fit_decreasing(sizes: list[int], capacity: int = LENGTH) -> list[tuple[int, int]]:
    """(bin, offset) for every size, in the order given; sizes are at most ``capacity``."""
    leaves = 1
    while leaves < len(sizes):
        leaves *= 2
    room = [capacity] * (2 * leaves)  # a node has the most room below it
    placed = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed[item] = (node - leaves, capacity - room[node])
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return placed


PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _pack_group(docs: list[tuple], length: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Place the documents of a group in sequences numbered from ``first`` on."""
    pieces = [
        (doc_id, start, min(length, len(ids) // 4 - start), len(ids) // 4, ids[4 * start : 4 * (start + length)])
        for doc_id, ids in docs
        for start in range(0, len(ids) // 4, length)
    ]
    placed = first_fit_decreasing([p[2] for p in pieces], length)
    columns = [
        *zip(*(p[:4] for p in pieces)), [first + b for b, _ in placed], [at for _, at in placed], [p[4] for p in pieces]
    ]
    names = ["doc_id", *(c.split()[0] for c in PIECES.split(", "))]
    types = [None, *[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names
    ), first + 1 + max(b for b, _ in placed)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end: bytes, length: int, group_tokens: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 40
    group, tokens = [], 0
    for batch in byte_batches(batches, "text"):
        ids, lengths = encoder(tokenizer).ids(batch["text"].to_pylist())
        data, ends, id_type = ids.tobytes(), np.append(0, 4 * np.cumsum(lengths)).tolist(), batch["doc_id"].type
        for doc_id, start, stop in zip(batch["doc_id"].to_pylist(), ends, ends[1:]):
            group.append((doc_id, data[start:stop] + end))
            tokens += (stop - start) // 4 + 1
            if tokens >= group_tokens:
                packed, next_id = _pack_group(group, length, next_id)
                yield packed.set_column(0, "doc_id", packed["doc_id"].cast(id_type))
                group, tokens = [], 0
    if group:
        packed, next_id = _pack_group(group, length, next_id)
        yield packed.set_column(0, "doc_id", packed["doc_id"].cast(id_type))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH,
    id_col: str = "doc_id", text_col: str = "text", group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``length`` tokens.

    One result row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens`` (ids of the document with its end id),
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian unsigned
    32-bit). The pieces of a sequence follow each other without gaps. NULL and empty
    texts are their end id alone; rows with repeated or NULL ids are documents of
    their own; an empty table gives an empty result, and other columns are ignored.

    A hash of the row, not of its text or id, deals the documents to partitions and
    orders them there, so copies spread evenly and a repeated task makes the same
    sequences. A task keeps one group of about four million tokens in memory.
    """
    order = F.xxhash64(ROW)
    rows = with_row_key(docs).select(F.col(id_col).alias("doc_id"), order.alias("_order"), text_or_empty(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    return (
        rows.repartition("_order").sortWithinPartitions("_order").select("doc_id", "text").mapInArrow(
            lambda b: _pack_partition(b, tokenizer, end, length, group_tokens), f"doc_id {id_type}, {PIECES}"
        )
    )
