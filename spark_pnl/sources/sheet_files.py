"""Writing very many small text files, one for each sheet of each workbook.

Each task writes whole files and renames them when complete, so a task that runs again
replaces its own files with the same content. The files lie where Spark's own writer
would put them, ``source=<source>/file_name=<name>/part-...``, and Spark reads them back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..session import staged

WRITTEN = "source string, file_name string, row_count long"
# What Spark escapes in the names of partition folders.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
QUOTED = {
    "\\": re.compile(rb'"(?:[^"\\]|\\.)*"', re.DOTALL),
    '"': re.compile(rb'"[^"]*"'),
}


def folder_name(column: str, value: str) -> str:
    """The folder of a partition value, named as Spark does."""
    return f"{column}=" + (ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__")


def _write_partition(batches: Iterator[pa.RecordBatch], folder: str, header: str | None, escape: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    attempt = TaskContext.get().taskAttemptId()
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    done = []
    for (source, name), lines in groupby(rows, key=lambda r: r[:2]):
        at = f"{root}/{folder_name('source', source)}/{folder_name('file_name', name)}"
        store.create_dir(at)
        draft, path = f"{at}/_draft-{attempt}", f"{at}/part-00000.csv"
        with store.open_output_stream(draft) as out:
            if header is not None:
                out.write(f"{header}\n".encode())
            for line in lines:
                out.write(f"{line[2]}\n".encode())
        store.move(draft, path)
        with store.open_input_stream(path) as written:
            n = QUOTED[escape].sub(b"", written.read()).count(b"\n")
        done.append((source, name, n - (header is not None)))
    columns = zip(*done) if done else [[]] * 3
    types = [pa.string(), pa.string(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["source", "file_name", "row_count"])


def write_sheet_files(lines: DataFrame, folder: str, header: str | None = None, escape: str = "\\") -> DataFrame:
    """Write the CSV records ``value`` of each (source, file_name) in ``row_idx`` order to one file.

    ``folder`` is a new folder on storage that all executors share. Returns source,
    file_name and row_count, counted in the written files: records without the
    ``header``. ``escape`` is what stands before a quote inside quoted text.
    """
    key = ["source", "file_name"]
    placed = lines.repartition(*key).sortWithinPartitions(*key, "row_idx").select(*key, "value")
    return staged(placed.mapInArrow(lambda b: _write_partition(b, folder, header, escape), WRITTEN), "sheet-files")
