"""Language identification with error-correcting output codes.

Every language has a codeword of +1/-1 bits. For each bit, a binary naive Bayes classifier over
hashed byte n-grams separates the positive languages from the negative ones. A text's calibrated
margins are decoded by the loss-weighted rule of Escalera, Pujol and Radeva (2010): the nearest
codeword is predicted, with each bit weighted by its classifier's accuracy on that codeword's
language.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.llm.batches import split_batches, configure_arrow_batch_size, text_bytes
from statmill.llm.training import bounded_sample, calibrate
from statmill.storage.scratch import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAM_LENGTHS = (2, 3, 5)
HASH_BITS = 18
NUM_BUCKETS = 1 << HASH_BITS
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ASCII_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
# Texts are hashed in chunks of this many bytes to fit in the CPU cache.
STRIDE = 1 << 15
# Expected fraction of each language's n-grams that is unseen in training.
SMOOTHING_FRACTION = 0.02
# Up to this many languages, every binary split gets a classifier.
MAX_EXHAUSTIVE_LANGUAGES = 6
COUNTING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``reliability`` have a row per language, ``weights`` one per n-gram bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the log-odds of the positive class for each text and code bit."""
        sums = np.zeros((len(batch), self.code.shape[1]))
        counts = np.zeros((len(batch), 1))
        for rows, starts, buckets in _hash_ngrams(batch):
            sums[rows] += np.add.reduceat(
                self.weights.take(buckets, axis=0), starts, dtype=float
            )
            counts[rows, 0] += np.add.reduceat(buckets != 0, starts, dtype=np.int64)
        return sums / np.sqrt(np.maximum(counts, 1))

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text against each language's codeword."""
        positive = self.reliability * (self.code > 0)
        negative = self.reliability * (self.code < 0)
        return (
            np.logaddexp(0, -margins) @ positive.T
            + np.logaddexp(0, margins) @ negative.T
        )

    def confidence(self, distances: np.ndarray) -> np.ndarray:
        """Return the probability that each text's nearest codeword is correct.

        All classifiers use the same n-grams, so the bits in which two codewords differ, about
        half of them, are averaged instead of being treated as independent evidence.
        """
        deltas = distances - distances.min(axis=1, keepdims=True)
        return 1 / np.exp(-deltas / math.ceil(self.code.shape[1] / 2)).sum(axis=1)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a codeword per language: an exhaustive code, or the best of many random dense codes."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1

    def max_similarity(code: np.ndarray) -> int:
        return np.triu(code @ code.T, 1).max()

    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced = np.repeat(np.resize([1, -1], n_languages)[:, None], n_bits, axis=1)
    return min((rng.permuted(balanced, axis=0) for _ in range(200)), key=max_similarity)


def fit_language_model(docs: DataFrame, max_per_language: int = 5_000) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_per_language`` documents per language.

    Rows with a null ``lang`` or no letters are ignored, and rows are not deduplicated. At most 256
    languages are used. A model with no languages labels every text as undetermined.
    """
    configure_arrow_batch_size(docs.sparkSession)
    examples = docs.select("doc_id", "text", "lang")
    sample = bounded_sample(examples, max_per_language, ["doc_id"], F.col("lang"))
    sample = materialize(sample.filter(F.col("text").rlike(LETTER_PATTERN)))
    counts = _count_ngrams(sample)
    languages = sorted(counts)
    code = build_codewords(len(languages))

    freqs = np.array([counts[lang] / counts[lang].sum() for lang in languages]).reshape(
        -1, NUM_BUCKETS
    )
    log_prob_pos, log_prob_neg = (
        np.log(
            freqs.T @ mask / np.maximum(mask.sum(axis=0), 1)
            + SMOOTHING_FRACTION / NUM_BUCKETS
        )
        for mask in (code > 0, code < 0)
    )
    weights = (log_prob_pos - log_prob_neg).astype(np.float32)
    return _calibrate_model(
        LanguageModel(languages, code, weights, np.ones(code.shape)), sample
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` for each row.

    A text is ambiguous if other codewords are so close that its score is below ``min_score``. Ties
    go to the first language by name. A null text, or one with no letters, is ``und`` with score 0.
    Duplicate rows and null ids each produce an output row, and empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**broadcast_model.value)
        for batch in split_batches(batches):
            preds = np.full(len(batch), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            if model.languages:
                has_letter = np.array(
                    pc.match_substring_regex(
                        batch["text"].fill_null(""), LETTER_PATTERN
                    )
                )
                distances = model.distances(model.margins(batch))[has_letter]
                preds[has_letter] = np.array(model.languages, object)[
                    distances.argmin(axis=1)
                ]
                scores[has_letter] = model.confidence(distances)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array(preds, pa.string()),
                    scores,
                    scores < min_score,
                ],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    )


def _hash_ngrams(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, row start offsets and hash buckets for each chunk and n-gram length.

    Texts are padded so that no n-gram spans two of them. An all-space n-gram hashes to bucket 0.
    """
    lowered = pa.record_batch({"text": pc.utf8_lower(batch["text"])})
    padding = b" " * max(NGRAM_LENGTHS)
    texts = [padding + text.translate(ASCII_TO_SPACE) for text in text_bytes(lowered)]
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join([*texts, b" " * 8]), np.uint8) ^ np.uint8(ord(" "))
    windows = np.ndarray(offsets[-1], "<u8", data, strides=(1,))
    for start in range(0, offsets[-1], STRIDE):
        chunk = windows[start : start + STRIDE].copy()
        first_row = np.searchsorted(offsets, start, "right") - 1
        rows = slice(first_row, np.searchsorted(offsets, start + len(chunk)))
        for length in NGRAM_LENGTHS:
            # A per-length multiplier makes n-grams of different lengths hash differently.
            ngrams = (chunk & np.uint64(256**length - 1)) * np.uint64(2 * length + 1)
            buckets = (ngrams * HASH_MULTIPLIER >> np.uint64(64 - HASH_BITS)).view(
                np.int64
            )
            yield rows, np.maximum(offsets[rows] - start, 0), buckets


def _count_ngrams(sample: DataFrame) -> dict[str, np.ndarray]:
    def to_row(group: pa.Table, counts: np.ndarray) -> pa.Table:
        return pa.table(
            {"lang": group["lang"][:1], "counts": [counts.astype("<f4").tobytes()]}
        )

    def count_partial(group: pa.Table) -> pa.Table:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in split_batches(group.to_batches()):
            for _, _, buckets in _hash_ngrams(batch):
                np.add.at(counts, buckets, 1)
        counts[0] = 0
        return to_row(group, counts)

    def merge_counts(group: pa.Table) -> pa.Table:
        partials = [
            np.frombuffer(counts, "<f4") for counts in group["counts"].to_pylist()
        ]
        return to_row(group, np.sum(partials, axis=0, dtype=float))

    schema = "lang string, counts binary"
    salted = sample.withColumn(
        "task", F.pmod(F.xxhash64("doc_id"), F.lit(COUNTING_TASKS))
    )
    partials = salted.groupBy("lang", "task").applyInArrow(count_partial, schema)
    totals = partials.groupBy("lang").applyInArrow(merge_counts, schema)
    return {lang: np.frombuffer(counts, "<f4") for lang, counts in totals.collect()}


def _calibrate_model(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Scale each classifier's margins to log-odds, and measure its accuracy per language."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(vars(model))

    def compute_margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            margins = pa.array(
                list(LanguageModel(**broadcast_model.value).margins(batch))
            )
            yield batch.select(["doc_id", "lang"]).append_column("margins", margins)

    table = sample.mapInArrow(
        compute_margins, "doc_id bigint, lang string, margins array<double>"
    ).toArrow()
    table = table.sort_by("doc_id")
    n_bits = model.code.shape[1]
    margins = table["margins"].combine_chunks().flatten().to_numpy().reshape(-1, n_bits)
    lang_indices = pc.index_in(
        table["lang"], pa.array(model.languages, pa.string())
    ).to_numpy()
    signs = model.code[lang_indices]
    scales = [
        calibrate(margins[:, [bit]], signs[:, bit] > 0)[0] for bit in range(n_bits)
    ]

    n_correct = np.ones(model.code.shape)
    np.add.at(n_correct, lang_indices, signs * margins > 0)
    return replace(
        model,
        weights=model.weights * np.maximum(scales, 0).astype(np.float32),
        reliability=n_correct / n_correct.mean(axis=1, keepdims=True),
    )
