"""Distribute code and files to Python workers, and process their input in size-limited blocks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from notegauge.sources import filesystem
from notegauge.sources.scratch import new_folder
from notegauge.workers import offsets_from_sizes, ship_library

BLOCK_BYTES = 1 << 20


def distribute_file(
    spark: SparkSession, prefix: str, content: bytes | memoryview
) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    path = f"{new_folder(spark, prefix)}/{name}"
    filesystem.write_new_file(spark, path, content)
    spark.sparkContext.addFile(path)
    return name


def text_slices(texts: pa.Array, max_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` bytes or ids; a longer text gets its own slice."""
    sizes = (
        texts.value_lengths()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    offsets = offsets_from_sizes(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    columns: Column | Sequence[Column],
    result_type: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to blocks of rows in an Arrow UDF, producing one value per row.

    ``function`` receives one array per column. The first holds the texts, whose sizes determine
    the block boundaries.
    """
    ship_library(spark)
    columns = [columns] if isinstance(columns, Column) else columns

    @arrow_udf(result_type)
    def map_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(arrays[0], block_bytes):
                yield function(*(array[row_slice] for array in arrays))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each use of its result.
    return map_blocks.asNondeterministic()(*columns)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1]
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each offset range of ``values`` into one binary value that Spark transfers as a unit."""
    buffers = map(
        pa.py_buffer,
        [offsets.astype(np.int64) * values.itemsize, values.view(np.uint8)],
    )
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return packed.cast(pa.binary())


def unpack_binary(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and the source row index of each value."""
    data, offsets = get_bytes_and_offsets(packed)
    return data.view(dtype), np.repeat(
        np.arange(len(packed)), np.diff(offsets) // dtype.itemsize
    )
