"""Packing pieces of documents into training sequences by bounded-space online best fit.

This is BBF-k of Csirik and Johnson, "Bounded space on-line bin packing: best is better than first"
(2001). Pieces are hash-partitioned into shards, and each shard streams through its own packer.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill.storage.scratch import materialize_with_metric

WAVES_PER_SHARD = 8
# A sequence id holds the shard in its high bits and a per-shard counter in this many low bits.
SEQUENCE_BITS = 32


class OpenBins:
    """At most ``limit`` sequences that still accept pieces, indexed by free space.

    Bit ``n`` of ``spaces`` is set while some open bin has exactly ``n`` tokens free, so the best
    fit for a piece is the lowest set bit at or above its length, and the fullest bin is the lowest
    set bit overall.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = self.n_open = self.n_started = 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its bin and offset. Opening a new bin may close the fullest."""
        if fit_mask := self.spaces >> length << length:
            bin_id, free = self._take_fullest(fit_mask)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take_fullest(self.spaces)
            bin_id, free = self.n_started, self.capacity
            self.n_started += 1
        if free > length:
            self.by_space[free - length].append(bin_id)
            self.spaces |= 1 << (free - length)
            self.n_open += 1
        return bin_id, self.capacity - free

    def _take_fullest(self, space_mask: int) -> tuple[int, int]:
        free = (space_mask & -space_mask).bit_length() - 1
        bin_id = self.by_space[free].pop()
        if not self.by_space[free]:
            self.spaces ^= 1 << free
        self.n_open -= 1
        return bin_id, free


def pack_pieces(pieces: DataFrame, capacity: int, open_bins: int = 8192) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are replaced. A null length, or one outside 1 to
    ``capacity``, raises ``ValueError``. Duplicate pieces are each packed, null ids are treated like
    any other id, and empty input gives empty output. Results do not depend on input partitioning.

    A packer processes one piece at a time. Pieces arrive in waves that roughly fill its open bins,
    longest first, so that short pieces arrive while the bins they fit into are still open.
    """
    length = F.col("length")
    pieces, (n_tokens, n_invalid) = materialize_with_metric(
        pieces.drop("sequence_id", "offset"),
        F.struct(
            F.sum(length), F.count_if(length.isNull() | ~length.between(1, capacity))
        ),
    )
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces do not have 1 to {capacity} tokens.")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = bins = None
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            shards = batch["shard"].to_numpy()
            placements = np.empty((len(rows), 2), np.int64)
            for i, (shard, size) in enumerate(
                zip(shards.tolist(), rows["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                placements[i] = bins.place(size)
            rows = rows.append_column(
                "sequence_id", (shards << SEQUENCE_BITS) + placements[:, 0]
            )
            yield rows.append_column("offset", placements[:, 1])

    n_waves = (n_tokens or 0) // (capacity * open_bins) + 1
    wave = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_waves))
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.select(F.struct("*").alias("row"), wave.alias("wave"))
        .withColumn("shard", F.floor(F.col("wave") / WAVES_PER_SHARD))
        .repartition("shard")
        .sortWithinPartitions("wave", F.desc("row.length"), "row.doc_id", "row.piece")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return a row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
