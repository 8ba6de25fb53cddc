"""Documents packed into chunks, and integer arrays packed into bytes.

Jobs that compare every word window of a corpus send far less through a shuffle
when a whole chunk of documents speaks at once: equal windows of a chunk are
sent once, sorted, and take two to three bytes each.  A chunk is a written row,
so it keeps its identity when a lost task runs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from creditlens.llm.wordhash import text_bytes
from creditlens.session import fresh_folder, ship_package

CHUNK_BYTES = 4 << 20


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array: differences, split into byte planes, then zstd."""
    values = np.ascontiguousarray(values)
    steps = values.copy()
    steps[1:] -= values[:-1]
    planes = steps.view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that ``pack`` compressed."""
    kind = np.dtype(dtype)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def written_chunks(docs: DataFrame, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write ``docs`` as rows (chunk long, data binary) of about ``chunk_bytes`` of text and read them back.

    ``data`` holds a record batch with all columns.  A document is never split.
    The table goes to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text_col)))
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1)
                row = to_bytes(batch.slice(at, to - at))
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([row], pa.binary())],
                                                 ["chunk", "data"])
                number, at = number + 1, to

    path = fresh_folder(spark, "chunks")
    (docs.mapInArrow(split, "chunk long, data binary")
     .write.option("compression", "uncompressed").parquet(path))
    return spark.read.schema("chunk long, data binary").parquet(path)
