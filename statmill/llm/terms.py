"""A sparse linear classifier over the words and word stems of a text.

A *term* is a substring matched against normalized text: ``" word "`` matches a whole word or
phrase, and ``" stem"`` matches any word with that prefix, which covers inflected forms.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.llm.batches import split_batches, text_bytes
from statmill.llm.training import sigmoid

STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 40
MAX_CANDIDATES = 20_000
# Minimum ratio of a candidate's rate in positive texts to its rate in negative texts.
MIN_LIFT = 6
# Density is the count per USUAL_WORDS words, smoothed by adding FEW_WORDS to each text's length.
USUAL_WORDS, FEW_WORDS = 200, 50
# L1 and L2 regularization strengths, in units of one example's log loss.
SPARSITY, SHRINKAGE = 0.1, 0.01

ASCII_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# Latin-1, general and CJK punctuation and spaces.
OTHER_PUNCTUATION = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")


def normalize_text(text: bytes) -> str:
    """Return the lowercased words, with a single space between them and at both ends."""
    lowercased = text.translate(ASCII_TO_SPACE).decode(errors="replace").lower()
    return f" {' '.join(OTHER_PUNCTUATION.sub(' ', lowercased).split())} "


class TermMatcher:
    """Aho-Corasick matcher that counts any number of terms in one pass over a text."""

    def __init__(self, terms: Sequence[str]):
        self.automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(terms):
            self.automaton.add_word(term, term_id)
        self.automaton.make_automaton()

    def counts(self, normalized_text: str) -> Counter[int]:
        """Count term occurrences in a normalized text, keyed by term ID."""
        matches = self.automaton.iter(normalized_text) if self.automaton else ()
        return Counter(term_id for _, term_id in matches)

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse features: the matched term IDs and the square roots of their densities."""
        normalized = normalize_text(text)
        counts = self.counts(normalized)
        density = (
            np.fromiter(counts.values(), float)
            * USUAL_WORDS
            / (FEW_WORDS + normalized.count(" "))
        )
        return np.fromiter(counts, np.int32), np.sqrt(density)


@dataclass(frozen=True)
class TermModel:
    """Logistic regression with non-negative term weights."""

    terms: list[str]
    weights: np.ndarray
    intercept: float

    def scores(self, matcher: TermMatcher, texts: Iterable[bytes]) -> np.ndarray:
        """Return each text's probability of label 1. ``matcher`` must use the model's terms."""
        margins = [
            self.weights[ids] @ values for ids, values in map(matcher.features, texts)
        ]
        return sigmoid(self.intercept + np.array(margins))


def fit_term_model(sample_df: DataFrame, known_terms: Sequence[str] = ()) -> TermModel:
    """Fit a model to a bounded sample with a ``text`` column and a ``target`` between 0 and 1.

    Candidate selection and feature extraction run in Spark, so the texts are never collected.
    """
    terms = sorted({*known_terms, *_candidate_terms(sample_df)})

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for batch in split_batches(batches):
            term_ids, values = zip(*map(matcher.features, text_bytes(batch)))
            yield (
                batch.select(["doc_id", "target"])
                .append_column("found", pa.array(term_ids, pa.list_(pa.int32())))
                .append_column("values", pa.array(values, pa.list_(pa.float64())))
            )

    schema = "doc_id bigint, target double, found array<int>, values array<double>"
    table = sample_df.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    term_ids, values = (table[name].combine_chunks() for name in ("found", "values"))
    rows = pc.list_parent_indices(term_ids).to_numpy()
    columns = term_ids.flatten().to_numpy()
    values, targets = values.flatten().to_numpy(), table["target"].to_numpy()

    # Scale each term by its precision so that high-precision terms are regularized less.
    doc_freq = np.bincount(columns, minlength=len(terms))
    precision = np.bincount(columns, targets[rows], len(terms)) / (doc_freq + 2)
    fingerprints = np.bincount(columns, values * np.log(rows + 2), len(terms))
    scale = precision * _non_redundant_term_mask(terms, fingerprints)
    weights, intercept = _coordinate_descent(
        rows, columns, values * scale[columns], targets, len(terms)
    )
    selected = np.flatnonzero(weights)
    return TermModel(
        [terms[i] for i in selected], (weights * scale)[selected], intercept
    )


def _non_redundant_term_mask(
    terms: Sequence[str], fingerprints: np.ndarray
) -> np.ndarray:
    """Return a mask over sorted terms, excluding stems seen only as a prefix of one longer term."""
    shortest_stems = (term[: 1 + min(STEM_LENGTHS)] for term in terms)
    longest_by_key = {
        key: term_id for term_id, key in enumerate(zip(shortest_stems, fingerprints))
    }
    return np.isin(np.arange(len(terms)), list(longest_by_key.values()))


def _candidate_terms(sample_df: DataFrame) -> list[str]:
    """Return terms that occur in several positive texts and are much rarer in negative ones."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = pa.array(
                [list(set(normalize_text(text).split())) for text in text_bytes(batch)],
                pa.list_(pa.string()),
            )
            padded_words = pc.binary_join_element_wise(" ", words.flatten(), " ", "")
            postings = pa.table(
                {"word": padded_words, "row": pc.list_parent_indices(words)}
            )
            for length in (*STEM_LENGTHS, MAX_WORD_LENGTH):
                terms = pc.utf8_slice_codeunits(postings["word"], 0, 1 + length)
                yield from _term_totals(
                    terms, postings["row"], batch["target"]
                ).to_batches()
                postings = postings.filter(pc.not_equal(terms, postings["word"]))

    num_positive, num_texts = sample_df.agg(F.sum("target"), F.count("*")).first()
    prior_odds = ((num_positive or 0) + 1) / (num_texts - (num_positive or 0) + 1)
    positive = F.col("positive")
    negative = F.col("texts") - F.col("positive")
    ranked_df = (
        sample_df.mapInArrow(count_terms, "term string, positive double, texts bigint")
        .groupBy("term")
        .agg(
            F.round(F.sum("positive"), 6).alias("positive"),
            F.sum("texts").alias("texts"),
        )
        .filter((positive > 1.5) & (positive > MIN_LIFT * prior_odds * negative))
        .orderBy((positive * positive / F.col("texts")).desc(), "term")
    )
    return [row.term for row in ranked_df.take(MAX_CANDIDATES)]


def _term_totals(
    terms: pa.ChunkedArray, rows: pa.ChunkedArray, targets: pa.Array
) -> pa.Table:
    """Return each term's target sum and document frequency, counting each row once per term."""
    grouped = pa.table({"term": terms, "row": rows}).group_by(
        ["term", "row"], use_threads=False
    )
    postings = grouped.aggregate([])
    postings = postings.append_column("target", targets.take(postings["row"]))
    totals = postings.group_by("term", use_threads=False).aggregate(
        [("target", "sum"), ("target", "count")]
    )
    return totals.rename_columns(["term", "positive", "texts"])


def _coordinate_descent(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_terms: int,
) -> tuple[np.ndarray, float]:
    """Minimize the regularized log loss by coordinate descent, adding the steepest terms first."""
    order = np.argsort(columns, kind="stable")
    rows = rows[order]
    columns = columns[order]
    values = values[order]
    offsets = np.searchsorted(columns, np.arange(num_terms + 1))
    # Add a mostly negative pseudo-observation to keep the intercept finite for any sample.
    targets = np.append(targets, 0.1)
    weights = np.zeros(num_terms)
    margins = np.full(len(targets), np.log(targets.sum() / (1 - targets).sum()))
    for _ in range(60):
        errors = sigmoid(margins) - targets
        neg_gradient = (
            -np.bincount(columns, errors[rows] * values, num_terms) - SPARSITY
        )
        active = np.flatnonzero(weights)
        neg_gradient[active] = 0
        candidates = np.argsort(-neg_gradient, kind="stable")[: 20 + len(active) // 4]
        for j in (*active, *candidates[neg_gradient[candidates] > 0]):
            term_rows = rows[offsets[j] : offsets[j + 1]]
            x = values[offsets[j] : offsets[j + 1]]
            probs = sigmoid(margins[term_rows])
            gradient = (
                (probs - targets[term_rows]) @ x + SPARSITY + SHRINKAGE * weights[j]
            )
            hessian = (probs * (1 - probs)) @ x**2 + SHRINKAGE
            step = max(min(-gradient / hessian, 3.0), -1.0, -weights[j])
            weights[j] += step
            margins[term_rows] += step * x
        probs = sigmoid(margins)
        margins -= np.clip((probs - targets).sum() / (probs @ (1 - probs)), -1, 1)
    return weights, float(margins[-1])
