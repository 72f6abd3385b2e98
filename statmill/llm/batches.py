"""Helpers for sending text to Python workers in size-limited Arrow batches."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    By default a batch of long texts takes tens of megabytes, and each task holds several off-heap
    copies of it. This setting does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_BATCH_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``MAX_BATCH_BYTES`` of ``text``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        starts = np.flatnonzero(np.diff(offsets // MAX_BATCH_BYTES, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS, since workers reused across tasks would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def text_bytes(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return each row's ``text`` as UTF-8 bytes, treating null as empty.

    On bytes, ``lower``, ``strip`` and ``split`` only recognize ASCII letters and ASCII whitespace.
    """
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
