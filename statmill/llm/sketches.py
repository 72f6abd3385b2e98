"""Fast similarity sketches of word shingles, split into bands for locality-sensitive hashing (LSH).

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match in
each coordinate with probability equal to the Jaccard similarity of their sets, with Chernoff-style
concentration as for MinHash. A set of n elements needs O(n + t log t) hashes for t coordinates,
instead of O(n t).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from statmill.llm.batches import split_batches, text_bytes

SKETCH_SCHEMA = """
    doc_id bigint, text_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"""

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Each coordinate stores its round in the high bits, so earlier rounds take precedence.
VALUE_BITS = np.uint64(48)
EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Words are delimited by ASCII whitespace, with A to Z lowercased. A text is represented by its
    set of ``shingle_words``-word shingles, or a single shingle if it has fewer words. Two sets
    match if their Jaccard similarity is at least ``percent``. The number of bands, each with
    ``band_size`` coordinates, is chosen to give a false negative rate of about ``miss_chance`` at
    the threshold. The rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.bands * self.band_size >= 1 << 15:
            raise ValueError(
                "The similarity must be 1 to 100%, and a low one needs small bands."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's distinct shingles as byte strings."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = mix64(hashes[:-1]) + word_hashes[offset:]
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two non-empty sets meet the Jaccard similarity threshold."""
        min_size, max_size = sorted((len(left), len(right)))
        if 100 * min_size < self.percent * max_size:
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            min_size + max_size - intersection_size
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def fast_sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set.

    Each of the first ``size`` rounds hashes every element to a random bin. Round ``size + i``
    assigns all elements to bin ``i``, which guarantees that every bin is filled. Each bin keeps the
    minimum value from its earliest round, and iteration stops once no bin is empty.
    """
    sketch = np.full(size, EMPTY_BIN)
    batch_rounds = math.ceil(size * (math.log(size) + 1) / len(hashes))
    for start in range(0, 2 * size, batch_rounds):
        rounds = np.arange(start, min(start + batch_rounds, 2 * size), dtype=np.uint64)[
            :, None
        ]
        draws = mix64(hashes + rounds * GOLDEN)
        random_bins = (draws >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        bins = np.where(rounds < size, random_bins, rounds - np.uint64(size))
        values = (rounds << VALUE_BITS) | (
            draws * GOLDEN >> (np.uint64(64) - VALUE_BITS)
        )
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() < EMPTY_BIN:
            break
    return sketch


def sketch_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its shingle set's size, 128-bit ``digest`` and LSH ``buckets``.

    An empty shingle set has a null digest and no buckets.
    """
    bands = config.bands
    sketch_size = config.bands * config.band_size
    coordinate_salts = mix64(np.arange(1, sketch_size + 1, dtype=np.uint64))

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [config.shingle_hashes(text) for text in text_bytes(batch)]
            shingle_counts = np.array([len(hashes) for hashes in shingle_sets])
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ]
            sketches = [
                fast_sketch(hashes, sketch_size)
                for hashes in shingle_sets
                if len(hashes)
            ]
            salted = mix64(
                np.array(sketches, np.uint64).reshape(-1, sketch_size)
                ^ coordinate_salts
            )
            buckets = salted.reshape(-1, config.band_size).sum(axis=1).view(np.int64)
            offsets = bands * np.append(0, np.cumsum(shingle_counts > 0))
            yield (
                batch.select(["doc_id", "text_id"])
                .append_column("n_shingles", shingle_counts)
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("buckets", pa.ListArray.from_arrays(offsets, buckets))
            )

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)
