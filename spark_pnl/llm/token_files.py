"""Token ids of a corpus as compact binary files, with an index of their blocks.

A file holds documents in ascending id order. Their ids are cut into blocks of 1,024,
each stored as a patched frame of reference: the block's minimum is subtracted, the
rest is packed at the bit width that fits 90% of the block, and the few larger values
stand in an exception list of positions and high bits. The index at the end of a file
gives each block's start, so a reader can fetch any part without decoding what is
before it.

Layout (little-endian)::

    blocks     packed bits, exception positions (u16), exception high bits (u32)
    index      per block: start u64, minimum u32, exceptions u16, width u8, padding u8
    documents  per document: id i64, tokens u64, 1 if the id is NULL u8
    footer     tokens u64, blocks u64, documents u64, start of the index u64, "PFOR0001"
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_pnl.llm.encoding import byte_batches, encoder
from spark_pnl.llm.rows import ROW, text_or_empty, with_row_key

MAGIC = b"PFOR0001"
BLOCK = 1024
FIT = 0.9
FILE_TOKENS = 8_000_000
INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("n_high", "<u2"), ("width", "u1"), ("pad", "u1")])
DOCUMENT = np.dtype([("id", "<i8"), ("tokens", "<u8"), ("no_id", "u1")])
FOOTER = np.dtype([("tokens", "<u8"), ("blocks", "<u8"), ("documents", "<u8"), ("index", "<u8")])


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of every value, packed row by row."""
    cut = np.unpackbits(values.astype("<u4").view("u1").reshape(*values.shape, 4), axis=2, bitorder="little")
    return np.packbits(cut[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def _unbits(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of :func:`_bits` for rows of ``BLOCK`` values."""
    bits = np.unpackbits(packed, axis=1, bitorder="little")[:, : BLOCK * width].reshape(len(packed), BLOCK, width)
    full = np.zeros((len(packed), BLOCK, 32), "u1")
    full[:, :, :width] = bits
    return np.packbits(full, axis=2, bitorder="little").view("<u4")[:, :, 0]


def encode_blocks(ids: np.ndarray, start: int = 0) -> tuple[list[bytes], np.ndarray]:
    """Blocks of ``ids`` and their index; the last one is filled up with its last id."""
    fill = -len(ids) % BLOCK
    rows = np.concatenate([ids, np.full(fill, ids[-1] if fill else 0, ids.dtype)]).reshape(-1, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    lengths = np.frexp(rest.astype("f8"))[1].astype("u1")  # bits that a value needs
    widths = np.partition(lengths, int(FIT * (BLOCK - 1)), axis=1)[:, int(FIT * (BLOCK - 1))]
    blocks: list[bytes] = [b""] * len(rows)
    index = np.zeros(len(rows), INDEX)
    index["least"], index["width"] = least, widths
    for width in np.unique(widths):
        width = int(width)
        for at in np.array_split(np.flatnonzero(widths == width), -(-int((widths == width).sum()) // 256)):
            packed = _bits(rest[at], width)
            for i, bits in zip(at, packed):
                places = np.flatnonzero(lengths[i] > width)
                high = (rest[i, places] >> width if width < 32 else rest[i, places] * 0).astype("<u4")
                index["n_high"][i] = len(places)
                blocks[i] = bits.tobytes() + places.astype("<u2").tobytes() + high.tobytes()
    sizes = np.fromiter(map(len, blocks), "u8", len(blocks))
    index["start"] = start + np.cumsum(sizes) - sizes
    return blocks, index


def decode_blocks(data: bytes, index: np.ndarray, start: int) -> np.ndarray:
    """Ids of the blocks in ``index``; ``data`` begins at byte ``start`` of the file."""
    out = np.empty((len(index), BLOCK), "<u4")
    raw = np.frombuffer(data, "u1")
    starts = (index["start"] - start).astype("i8")
    for width in np.unique(index["width"]):
        width, at = int(width), np.flatnonzero(index["width"] == width)
        n = BLOCK * width // 8
        for part in np.array_split(at, -(-len(at) // 256)):
            packed = raw[starts[part][:, None] + np.arange(n)]
            out[part] = _unbits(packed, width)
    for i in np.flatnonzero(index["n_high"]):
        n, a = int(index["n_high"][i]), int(starts[i]) + BLOCK * int(index["width"][i]) // 8
        places = np.frombuffer(data, "<u2", n, a)
        out[i, places] |= np.frombuffer(data, "<u4", n, a + 2 * n) << np.uint32(index["width"][i])
    return (out + index["least"][:, None]).reshape(-1)


class TokenFile:
    """Writes one file under a name of its own and renames it when it is complete."""

    def __init__(self, folder: str, name: str):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.path, self.draft = f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.draft)
        self.rest, self.at, self.tokens = np.zeros(0, "<u4"), 0, 0
        self.index: list[np.ndarray] = []
        self.documents: list[tuple] = []

    def _write(self, ids: np.ndarray) -> None:
        blocks, index = encode_blocks(ids, self.at)
        data = b"".join(blocks)
        self.out.write(data)
        self.at += len(data)
        self.index.append(index)

    def add(self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.documents += [(d or 0, n, d is None) for d, n in zip(doc_ids, lengths.tolist())]
        self.tokens += len(ids)
        held = np.concatenate([self.rest, ids])
        whole = len(held) // BLOCK * BLOCK
        if whole:
            self._write(held[:whole])
        self.rest = held[whole:]

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest)
        index = np.concatenate([np.zeros(0, INDEX), *self.index])
        self.out.write(index.tobytes())
        self.out.write(np.array(self.documents, DOCUMENT).tobytes())
        self.out.write(np.array([(self.tokens, len(index), len(self.documents), self.at)], FOOTER).tobytes() + MAGIC)
        self.out.close()
        self.store.move(self.draft, self.path)


FILES = "part int, number int, name string, n_docs long, n_tokens long"


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    part, number, file = TaskContext.get().partitionId(), 0, None
    done = []

    def finish():
        file.close()
        done.append((part, number, file.path.rsplit("/", 1)[-1], len(file.documents), file.tokens))

    for batch in byte_batches(batches, "text"):
        ids, lengths = encoder(tokenizer).ids(batch["text"].to_pylist())
        file = file or TokenFile(folder, f"tokens-{part:06d}-{number:04d}.pfor")
        file.add(batch["doc_id"].to_pylist(), np.insert(ids, np.cumsum(lengths), end_id), lengths + 1)
        if file.tokens >= file_tokens:
            finish()
            file, number = None, number + 1
    if file:
        finish()
    columns = zip(*done) if done else [[]] * 5
    types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], ["part", "number", "name", "n_docs", "n_tokens"]
    )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", file_tokens: int = FILE_TOKENS,
) -> None:
    """Encode all ``docs`` in ascending id order into token files under ``folder``.

    ``folder`` is a new folder on storage that all executors share. NULL text counts
    as empty, so such a document is the end id alone; NULL ids come first, and
    repeated ids keep one entry for each row. An empty table gives an index without
    files. Each task writes whole files and renames them when complete, so a task
    that runs again replaces its own files with the same content. ``files`` lists
    what was written. Other columns of ``docs`` are ignored.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    order = [F.col("doc_id"), F.col(ROW)]
    rows = with_row_key(docs).select(F.col(id_col).cast("long").alias("doc_id"), ROW, text_or_empty(text_col).alias("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        lambda b: _write_partition(b, folder, tokenizer, end_id, file_tokens), FILES
    ).write.parquet(f"{folder}/files")


def read_file(folder: str, name: str, step: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (documents, their ids) of one file, a run of blocks at a time.

    A document that runs on into the next blocks is held back until it is complete.
    """
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{name}") as f:
        tail = FOOTER.itemsize + len(MAGIC)
        raw = f.read_at(tail, f.size() - tail)
        if raw[-len(MAGIC) :] != MAGIC:
            raise ValueError(f"{name} is no complete token file")
        foot = np.frombuffer(raw, FOOTER, 1)[0]
        start = int(foot["index"])
        index = np.frombuffer(f.read_at(int(foot["blocks"]) * INDEX.itemsize, start), INDEX)
        documents = np.frombuffer(
            f.read_at(int(foot["documents"]) * DOCUMENT.itemsize, start + index.nbytes), DOCUMENT
        )
        ends = np.cumsum(documents["tokens"]).astype("i8")
        held, first, before = np.zeros(0, "<u4"), 0, 0  # before: ids of the documents already given
        bounds = np.append(index["start"], foot["index"]).astype("i8")
        for at in range(0, len(index), step):
            to = min(at + step, len(index))
            data = f.read_at(int(bounds[to] - bounds[at]), int(bounds[at]))
            held = np.concatenate([held, decode_blocks(data, index[at:to], int(bounds[at]))])
            last = int(np.searchsorted(ends, before + len(held), side="right"))
            if last > first:
                n = int(ends[last - 1]) - before
                yield documents[first:last], held[:n]
                held, first, before = held[n:], last, before + n


def _read_partition(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
            for documents, ids in read_file(folder, name):
                lengths = documents["tokens"].astype("i8")
                offsets = np.append(0, np.cumsum(lengths))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(documents["id"], mask=documents["no_id"].astype(bool)),
                        pa.array(start + offsets[:-1]),
                        pa.array(lengths),
                        pa.Array.from_buffers(
                            pa.binary(), len(lengths), [None, pa.py_buffer((offsets * 4).astype("<i4")), pa.py_buffer(ids.tobytes())]
                        ),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                start += int(offsets[-1])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the token files under ``folder``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = starts.repartition(max(1, files.count()), "name")
    return spread.mapInArrow(lambda b: _read_partition(b, folder), "doc_id long, start long, n_tokens long, ids binary")
