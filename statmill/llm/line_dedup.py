"""Line-level deduplication of boilerplate such as menus, notices and licences.

The first pass adds the hash of every line to a pair of Bloom filters. The second selects candidate
lines that match the seen-twice filter. Only their SHA-256 digests are shuffled, to compute exact
document frequencies and to choose the document that retains each line.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.batches import split_batches, configure_arrow_batch_size, text_bytes
from statmill.llm.bloom import build_duplicate_filters, seen_twice
from statmill.llm.expressions import bind, null_to_empty
from statmill.llm.joins import edit_texts, join_lookup, text_id, with_edits
from statmill.storage.scratch import materialize


@dataclass(frozen=True)
class LineDedupRule:
    """Settings for which lines count as duplicates and which document retains them.

    A line's *key* is the line stripped of outer ASCII whitespace, with A to Z lowercased. A key of
    at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept
    only in the one with the lowest ``doc_id``, or the highest if ``newest_first`` is set.

    The last two fields affect performance only. ``expected_lines`` skips the line-counting pass,
    and ``max_filter_bytes`` caps the broadcast filter, which needs about two bits per line to keep
    the false positive rate near 3%.
    """

    min_chars: int = 40
    min_documents: int = 5
    newest_first: bool = True
    expected_lines: int | None = None
    max_filter_bytes: int = 128 << 20

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("A line needs at least two documents to be repeated.")


def dedup_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    A null or empty text is one empty line. The document that retains a line keeps every copy of it.
    Rows sharing a ``doc_id`` count as one document, but each gets its own result. Rows with a null
    ``doc_id`` are not counted and retain no duplicate lines. Empty input gives empty output.
    """
    text = null_to_empty("doc.text")
    dropped = F.col("dropped")
    return with_edits(docs, _lines_to_drop(docs, rule)).select(
        "doc_id",
        _line_count(text).alias("n_lines"),
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(dropped.isNull(), text)
        .otherwise(_remove_dropped_lines(text))
        .alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``docs`` with the texts from ``dedup_lines``, dropping documents that become blank.

    Documents with no dropped lines are unchanged, even if they are null or empty.
    """
    is_changed = F.col("dropped").isNotNull()
    edited = edit_texts(
        with_edits(docs, _lines_to_drop(docs, rule)), is_changed, _remove_dropped_lines
    )
    retained = F.filter(
        F.array("doc"), lambda doc: ~is_changed | doc["text"].rlike(r"\S")
    )
    return edited.select(F.inline(retained))


def _lines_to_drop(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``dropped`` line indices for each text that has lines to remove."""
    candidates = materialize(_find_duplicate_candidates(docs, rule))
    pick_id = F.max if rule.newest_first else F.min
    duplicates = (
        candidates.groupBy("digest")
        .agg(
            F.count_distinct("doc_id").alias("holders"),
            pick_id("doc_id").alias("keeper"),
        )
        .filter(F.col("holders") >= rule.min_documents)
        .select("digest", "keeper")
    )
    return (
        join_lookup(candidates, duplicates, ["digest"], spread="doc_id")
        .filter("doc_id IS DISTINCT FROM keeper")
        .groupBy("doc_id", "text_id")
        .agg(F.flatten(F.collect_set("lines")).alias("dropped"))
    )


def _find_duplicate_candidates(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return one row per text and possibly duplicated key, with its line indices in ``lines``."""
    configure_arrow_batch_size(docs.sparkSession)
    min_chars = rule.min_chars

    def hash_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _hash_keys(
            key
            for text in text_bytes(batch)
            for key in _index_lines_by_key(text, min_chars)
        )

    n_lines = (
        rule.expected_lines
        or docs.agg(F.sum(_line_count(F.col("text")))).first()[0]
        or 0
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        seen_twice(docs.select("text"), n_lines, rule.max_filter_bytes, hash_batch)
    )

    def probe_filter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            entries = [
                (row, key, lines)
                for row, text in enumerate(text_bytes(batch))
                for key, lines in _index_lines_by_key(text, min_chars).items()
            ]
            is_candidate = build_duplicate_filters(
                broadcast_filter.value, _hash_keys(key for _, key, _ in entries)
            )
            if is_candidate.any():
                rows, keys, lines = zip(*compress(entries, is_candidate))
                yield (
                    batch.select(["doc_id", "text_id"])
                    .take(list(rows))
                    .append_column(
                        "digest", [hashlib.sha256(key).digest() for key in keys]
                    )
                    .append_column("lines", pa.array(lines, pa.list_(pa.int32())))
                )

    return docs.select(F.col("doc_id").cast("bigint"), text_id(), "text").mapInArrow(
        probe_filter, "doc_id bigint, text_id bigint, digest binary, lines array<int>"
    )


def _index_lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    indices_by_key = {}
    for index, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            indices_by_key.setdefault(key, []).append(index)
    return indices_by_key


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64).view(np.int64)


def _line_count(text: Column) -> Column:
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return n_newlines.cast("bigint") + 1


def _remove_dropped_lines(text: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")
        )
        return F.array_join(F.transform(retained, lambda index: lines[index]), "\n")

    return bind(F.split(text, "\n"), join_retained_lines)
