"""Arrow and NumPy helpers for processing text in Python inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tripmill.llm.columns import text_or_empty


def apply_text_udf(
    func: Callable[..., tuple], schema_ddl: str, *extra_cols: Column
) -> Column:
    """Return `func(text, *extra_cols)` as a struct per row. Text is passed as UTF-8 bytes, and null as empty bytes."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(value.as_py() for value in row))
            for row in zip(*columns, strict=True)
        ]
        return pa.array(results, arrow_type)

    return arrow_udf(process_batch, schema)(text_or_empty().cast("binary"), *extra_cols)


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose total `text` size, excluding the first row, is less than `block_bytes`."""
    for batch in batches:
        block_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // block_bytes
        _, starts, sizes = np.unique(block_ids, return_index=True, return_counts=True)
        yield from (
            batch.slice(start, size) for start, size in zip(starts, sizes, strict=True)
        )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the texts' offsets into it."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of `values` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, so rows bound for the same task shuffle as one value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
