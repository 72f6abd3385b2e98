"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed and broadcast, so documents are scanned without a shuffle. A
document n-gram is hashed only if its first word starts a benchmark n-gram, and hash matches are
verified by comparing the words. Only the hits are shuffled, and only built-in functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.expressions import ascii_lower, bind, null_to_empty
from statmill.llm.joins import (
    materialize_for_broadcast,
    edit_texts,
    text_id,
    with_edits,
)
from statmill.storage.scratch import materialize

# Matches anything except ASCII control characters, whitespace and punctuation.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Scan texts in overlapping blocks, so that no scanned row contains an entire long document.
BLOCK_WORDS = 256


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each document.

    An n-gram is ``ngram_size`` consecutive words of a ``benchmark`` item's ``text``, or all words
    of a shorter item; ASCII case and punctuation are ignored. ``hit_words`` lists the zero-based
    positions of the words in any matching n-gram, and ``item_ids`` lists the matched items.

    Null and empty texts have no words. An item with a null ID produces hits but is not listed. Rows
    with the same ``doc_id`` (including null) and text are deduplicated. An empty benchmark produces
    no hits, and empty ``docs`` produces no rows.
    """
    return _find_benchmark_matches(docs, benchmark, ngram_size).drop("text_id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` reports no hits."""
    docs_with_hits = _with_hits(docs, benchmark, ngram_size, F.lit(True))
    return docs_with_hits.filter("hits IS NULL").select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``docs``."""

    def remove_hit_words(text: Column) -> Column:
        # The first part holds any text before the first word.
        words = F.array_prepend(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), "")
        return bind(
            F.zip_with(words, F.split(text, WORD_PATTERN), lambda a, b: F.concat(a, b)),
            concat_clean_parts,
        )

    def concat_clean_parts(parts: Column) -> Column:
        clean_positions = F.array_except(
            F.sequence(F.lit(-1), F.size(parts) - 2), F.col("hits")
        )
        return F.concat_ws(
            "", F.transform(clean_positions, lambda position: parts[position + 1])
        )

    docs_with_hits = _with_hits(docs, benchmark, ngram_size, F.col("hit_words"))
    return edit_texts(
        docs_with_hits, F.col("hits").isNotNull(), remove_hit_words
    ).select("doc.*")


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, hits: Column
) -> DataFrame:
    matches = _find_benchmark_matches(docs, benchmark, ngram_size, with_clean=False)
    return with_edits(docs, matches.select("doc_id", "text_id", hits.alias("hits")))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, with_clean: bool = True
) -> DataFrame:
    ngrams, num_shards = materialize_for_broadcast(
        _benchmark_windows(benchmark, ngram_size)
    )
    blocks = _split_into_blocks(docs.select("doc_id", text_id(), "text"), ngram_size)
    shard = F.pmod(F.col("hash"), F.lit(num_shards))
    scans = [
        _scan(blocks, ngrams.filter(shard == i), with_clean and i == 0)
        for i in range(num_shards)
    ]
    # If the benchmark is too large for a single broadcast, run one scan per shard sequentially.
    hits = (
        scans[0]
        if num_shards == 1
        else reduce(DataFrame.unionByName, map(materialize, scans))
    )

    hit_span = F.when(F.col("length").isNotNull(), F.struct("place", "length"))
    hit_positions = F.transform(
        F.collect_set(hit_span),
        lambda hit: F.sequence(hit.place, hit.place + hit["length"] - 1),
    )
    return hits.groupBy("doc_id", "text_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def _split_into_blocks(df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``text`` into one or more word blocks, each with its offset and ``n_words``."""

    def build_blocks(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(BLOCK_WORDS)),
            lambda start: F.struct(
                F.size(words).alias("n_words"),
                start.alias("block_start"),
                F.slice(words, start + 1, BLOCK_WORDS + ngram_size - 1).alias("block"),
            ),
        )

    words = F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(WORD_PATTERN), 0
    )
    return df.select("*", F.inline(bind(words, build_blocks))).drop("text")


def _window_at(step: Column, length: Column) -> Column:
    return F.concat_ws(" ", F.slice("block", step + 1, length))


def _benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct benchmark n-gram, with the IDs of the items that contain it."""
    length = F.least("n_words", F.lit(ngram_size))
    return (
        _split_into_blocks(benchmark.select("item_id", "text"), ngram_size)
        .select(
            "*", F.posexplode(F.slice("block", 1, BLOCK_WORDS)).alias("step", "word")
        )
        .filter(F.col("step") + length <= F.size("block"))
        .groupBy(
            _window_at(F.col("step"), length).alias("words"),
            "word",
            length.alias("length"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("hash", F.xxhash64("words"))
    )


def _scan(blocks: DataFrame, ngrams: DataFrame, with_clean: bool) -> DataFrame:
    """Return one row per n-gram match and, if ``with_clean``, at least one row per document."""
    first_words = ngrams.groupBy(F.xxhash64("word").alias("opener")).agg(
        F.collect_set("length").alias("lengths")
    )
    hashes = ngrams.select("hash", "words", "length", "item_ids")
    step, ngram = F.col("step"), F.col("window")
    position = F.col("block_start") + F.coalesce(step, F.lit(0))
    is_doc_marker = F.lit(with_clean) & (position == 0)
    # Compare with "between" instead of equality, so that the numeric hash is the only join key.
    words = F.col("words")
    join_condition = (F.xxhash64(ngram) == F.col("hash")) & ngram.between(words, words)
    return (
        blocks.select(
            "*",
            F.posexplode_outer(F.slice("block", 1, BLOCK_WORDS)).alias("step", "word"),
        )
        .join(F.broadcast(first_words), F.xxhash64("word") == F.col("opener"), "left")
        .filter(F.col("opener").isNotNull() | is_doc_marker)
        .withColumn("tried", F.explode_outer("lengths"))
        .withColumn("window", _window_at(step, F.col("tried")))
        .join(F.broadcast(hashes), join_condition, "left")
        .filter(F.col("hash").isNotNull() | is_doc_marker)
        .select(
            "doc_id",
            "text_id",
            "n_words",
            position.alias("place"),
            "length",
            "item_ids",
        )
    )
