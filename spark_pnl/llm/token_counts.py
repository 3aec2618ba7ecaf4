"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_pnl.llm.encoding import byte_batches, encoder
from spark_pnl.llm.rows import text_or_empty

def count_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its number of tokens."""
    for batch in byte_batches(batches, "text"):
        _, n_tokens = encoder(tokenizer).ids(batch["text"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(n_tokens, pa.int64())], [*batch.schema.names[:-1], "n_tokens"]
        )


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file or a ``sentencepiece``
    model, readable on every executor. No begin, end or padding tokens are added and
    nothing is truncated; special strings inside a text count as the library takes
    them by default. NULL and empty texts have 0 tokens. Rows with repeated or NULL
    ids are counted one by one, an empty table gives an empty result, and other
    columns of ``docs`` are ignored. Only the counts leave the workers; there is no
    shuffle.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: count_batches(b, tokenizer), f"doc_id {id_type}, n_bytes long, n_tokens long")
