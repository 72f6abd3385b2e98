"""A pair of Bloom filters, built in parallel, for detecting candidate duplicate hashes.

Each task builds its own *once* (seen) and *twice* (duplicate) filters. Two pairs are merged
bitwise: a twice bit is set if it is set in either twice filter or in both once filters. The filters
are partitioned into segments that are merged in separate tasks, and tasks emit only the positions
of their set bits. No machine therefore holds the entire once filter, and shuffle size scales with
the number of hashes.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Odd multipliers, one for each bit that a hash sets.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)
BITS_PER_HASH = 16
MIN_SEGMENTS = 16
MIN_SEGMENT_BITS = 1 << 10
MAX_SEGMENT_BITS = 1 << 27
# The twice filter is sparse, so it is OR-folded into a smaller bitmap before it is collected.
MIN_FOLD = 8
HASHES_PER_PAIR = 1 << 20


def build_duplicate_filters(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes added to the filter more than once, with some false positives."""
    num_segments, segment_bytes = bitmap.shape
    segment, bits = _bit_positions(hashes, num_segments, 8 * segment_bytes)
    return (bitmap[segment[:, None], bits >> 3] & _bit_masks(bits)).all(axis=1)


def seen_twice(
    df: DataFrame,
    expected_hashes: int,
    max_bytes: int,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray] = lambda batch: batch[
        "hash"
    ].to_numpy(),
) -> np.ndarray:
    """Build the Bloom filters, sized for a total of ``expected_hashes``.

    ``hash_fn`` returns the 64-bit hashes of a batch. Hashing and insertion run in a single step,
    because each additional step in a task needs its own Python worker.

    Returns the twice filter, with one row of bytes per segment and at most ``max_bytes`` in total.
    Setting ``max_bytes`` or ``expected_hashes`` too low only increases the false positive rate.
    """
    target_bits = max(expected_hashes * BITS_PER_HASH, MIN_SEGMENTS * MIN_SEGMENT_BITS)
    segment_bits = min(
        _floor_power_of_two(target_bits // MIN_SEGMENTS), MAX_SEGMENT_BITS
    )
    num_segments = min(-(-target_bits // segment_bits), max_bytes)
    folded_bytes = min(
        segment_bits // 8 // MIN_FOLD, _floor_power_of_two(max_bytes // num_segments)
    )

    def build_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in _coalesce_arrays(map(hash_fn, batches)):
            segment, bits = _bit_positions(hashes, num_segments, segment_bits)
            positions, counts = np.unique(
                segment[:, None] * segment_bits + bits, return_counts=True
            )
            segment_ids, starts = np.unique(
                positions // segment_bits, return_index=True
            )
            once = np.split(positions % segment_bits, starts[1:])
            twice = [
                pos[count > 1] for pos, count in zip(once, np.split(counts, starts[1:]))
            ]
            yield pa.record_batch(
                {
                    "segment": segment_ids,
                    "once": [*map(_pack, once)],
                    "twice": [*map(_pack, twice)],
                }
            )

    def merge_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filters = (row for batch in batches for row in batch.to_pylist())
        for segment, pairs in groupby(partial_filters, itemgetter("segment")):
            once, twice = np.zeros((2, segment_bits // 8), np.uint8)
            for pair in pairs:
                bits = _unpack(pair["once"])
                _set_bits(twice, bits[once[bits >> 3] & _bit_masks(bits) > 0])
                _set_bits(twice, _unpack(pair["twice"]))
                _set_bits(once, bits)
            folded = np.bitwise_or.reduce(twice.reshape(-1, folded_bytes))
            yield pa.record_batch({"segment": [segment], "twice": [folded.tobytes()]})

    merged = (
        df.mapInArrow(
            build_partial_filters, "segment bigint, once binary, twice binary"
        )
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge_partial_filters, "segment bigint, twice binary")
    )
    bitmap = np.zeros((num_segments, folded_bytes), np.uint8)
    for segment, twice in merged.collect():
        bitmap[segment] = np.frombuffer(twice, np.uint8)
    return bitmap


def _floor_power_of_two(n: int) -> int:
    return 1 << (n.bit_length() - 1)


def _bit_positions(
    hashes: np.ndarray, num_segments: int, segment_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's segment and bit positions. Folding only drops a position's high bits."""
    mixed = (hashes.view(np.uint64)[:, None] * HASH_MULTIPLIERS >> np.uint64(32)).view(
        np.int64
    )
    return hashes % num_segments, mixed % segment_bits


def _bit_masks(bits: np.ndarray) -> np.ndarray:
    return (1 << (bits & 7)).astype(np.uint8)


def _set_bits(bitmap: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, bits >> 3, _bit_masks(bits))


def _pack(bits: np.ndarray) -> bytes:
    return zlib.compress(np.diff(bits, prepend=0).astype("<u4").tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "<u4").cumsum(dtype=np.int64)


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for hashes in arrays:
        buffer.append(hashes)
        count += len(hashes)
        if count >= HASHES_PER_PAIR:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
