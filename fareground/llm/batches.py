"""Helpers for processing Arrow batches in tasks while keeping working memory independent of batch size."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20

_BLANK = re.compile(rb"\s")


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes and the ``len + 1`` value offsets into it."""
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_bounds(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices covering at most ``max_bytes`` each. An oversized value gets its own slice."""
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    offsets, start = to_byte_buffers(values)[1], 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``, using ``slice_bounds``."""
    for batch in batches:
        for bounds in slice_bounds(batch[column]):
            yield batch[bounds]


def bytes_udf(
    factory: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a non-null text column.

    Each task calls ``factory`` once and applies the returned function to slices of UTF-8 encoded values.
    """

    def convert_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = factory()
        for values in arrays:
            for bounds in slice_bounds(values):
                yield convert(values[bounds])

    udf = arrow_udf(convert_batches, result_type)
    return lambda text: udf(text.cast("binary"))


def split_text_blocks(text: bytes, block_bytes: int = 1 << 20) -> Iterator[bytes]:
    """Split text at ASCII whitespace into blocks of about ``block_bytes``."""
    start = 0
    while start < len(text):
        match = _BLANK.search(text, start + block_bytes)
        stop = match.end() if match else len(text)
        yield text[start:stop]
        start = stop


def word_offsets(text: bytes) -> np.ndarray:
    """Return the start offset of each word delimited by ASCII whitespace, followed by the text length."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    return np.append(np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
