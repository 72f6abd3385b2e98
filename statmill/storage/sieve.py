"""A bounded-size Bloom filter for key sets that are too large to broadcast."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.storage import scratch

# Each key sets three bits of one 64-bit word, for a false positive rate of about 1%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 3
# Estimated hash table size per word.
WORD_BYTES = 64


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches, without a shuffle.

    ``n_keys`` is the number of distinct ``keys``. Once the filter reaches the broadcast size limit,
    additional keys only increase the false positive rate; there are no false negatives.
    """
    n_words = min(
        n_keys // KEYS_PER_WORD + 1, scratch.MAX_BROADCAST_BYTES // WORD_BYTES
    )
    # Equal values of different types have different hashes.
    if not n_words or not set(keys.dtypes) <= set(df.dtypes):
        return df, df.limit(0)

    df, keys = (
        side.withColumn("_digest", F.xxhash64(*keys.columns)) for side in (df, keys)
    )
    key_hash = F.col("_digest")
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.join(bloom_filter, word_index == F.col("_word"), "left")
    might_match = mask.bitwiseAND(F.bitwise_not(F.zeroifnull("_bits"))) == 0
    temp_columns = ["_digest", *bloom_filter.columns]
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        ~might_match
    ).drop(*temp_columns)
