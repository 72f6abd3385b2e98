"""Toxicity scoring with weak supervision.

Lexicon and regex *labeling functions* vote on every training document. A generative label model
estimates their accuracies and correlations from the vote counts. A linear classifier is then
trained on the posterior labels, and only that classifier is used to score document text.

Gold labels are optional and only need to cover a few documents. They are used to learn lexicons in
the corpus's own languages and to anchor the label model.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.batches import split_batches, configure_arrow_batch_size, text_bytes
from statmill.llm.label_model import (
    MAX_LABELING_FUNCTIONS,
    UNKNOWN,
    LabelModel,
    fit_label_model,
)
from statmill.llm.sketches import SimilarityConfig
from statmill.llm.terms import TermMatcher, TermModel, fit_term_model, normalize_text
from statmill.llm.training import bounded_sample
from statmill.storage.scratch import materialize
from statmill.storage.tables import create_empty_df

# Seed lexicons of common abusive English terms. A trailing "*" matches any suffix.
SEED_LEXICONS = {
    "insults": [
        "idiot*",
        "imbecile*",
        "moron*",
        "stupid",
        "dumbass*",
        "cretin*",
        "halfwit*",
    ],
    "contempt": ["scum*", "loser*", "worthless", "pathetic", "vermin", "subhuman*"],
    "obscenity": ["fuck*", "shit*", "bitch*", "asshole*", "bastard*"],
    "hostility": ["shut up", "go to hell", "drop dead", "kill yourself", "i hate you"],
}
# RE2 patterns for abusive phrasing and tone.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |so )?(?:an? )?(?:dumb|ugly|useless|fool|joke)",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to) (?:kill|hurt|beat|destroy) you\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#@!]t|b[*#@!]tch|a[*#$]{2}hole)",
    "shouting": r"\b[A-Z]{3,}(?:[ ,!]+[A-Z]{2,}){3}",
    "exclaiming": r"[!?]{3}",
}
LEARNED_LEXICONS = 8
# Minimum classifier weight for a term learned from gold labels to be added to a lexicon.
LEXICON_WEIGHT = 0.3
THRESHOLD = 0.3


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicon and regex labeling functions, in that order. Each fires on any match in a text."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"The label model takes at most {MAX_LABELING_FUNCTIONS} voters."
            )

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The sorted, distinct terms across all lexicons."""
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def vote(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``votes`` column with a bitmask of the labeling functions that fired."""
        matcher = TermMatcher(self.terms)
        masks = dict.fromkeys(self.terms, 0)
        for bit, lexicon in enumerate(self.lexicons.values()):
            masks.update({term: masks[term] | 1 << bit for term in lexicon})
        masks_by_id = np.fromiter(masks.values(), np.int64)
        for batch in split_batches(batches):
            matches = (
                list(matcher.counts(normalize_text(text))) for text in text_bytes(batch)
            )
            votes = np.array(
                [np.bitwise_or.reduce(masks_by_id[term_ids]) for term_ids in matches]
            )
            for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
                is_match = pc.match_substring_regex(batch["text"], pattern).fill_null(
                    False
                )
                votes |= is_match.cast(pa.int64()).to_numpy() << bit
            yield batch.append_column("votes", votes)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, with its labeling functions and label model kept for inspection."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: TermModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the lowest score."""
        classifier = self.classifier

        @F.arrow_udf("double")
        def toxicity(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = TermMatcher(classifier.terms)
            for array in arrays:
                batches = split_batches([pa.record_batch({"text": array})])
                texts = (text for batch in batches for text in text_bytes(batch))
                yield pa.array(classifier.scores(matcher, texts))

        return toxicity(text)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame | None = None,
    max_examples: int = 20_000,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Train on ``docs_df`` and optional gold labels (``doc_id``, ``toxic`` as 0 or 1).

    Votes are counted over all documents. At most ``max_examples`` labels are used, and the
    classifier is fitted on at most that many documents, with near-duplicates removed. Null labels
    and labels with no matching document are ignored, and conflicting labels resolve to toxic. With
    no training signal, the model classifies nothing as toxic.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    if labels_df is None:
        labels_df = create_empty_df(docs_df.sparkSession, "doc_id bigint, toxic int")
    texts_df = texts_df.join(
        F.broadcast(_sample_gold_labels(labels_df, max_examples)), "doc_id", "left"
    )

    labeled_df = _sample_distinct_examples(
        texts_df.filter("label IS NOT NULL"), max_examples
    )
    learned_lexicons = _build_learned_lexicons(
        fit_term_model(labeled_df.withColumn("target", F.col("label").cast("double")))
    )
    seed_lexicons = {
        name: [*map(_parse_lexicon_entry, entries)]
        for name, entries in lexicons.items()
    }
    labeling_fns = LabelingFunctions(seed_lexicons | learned_lexicons, patterns)

    label_model = _fit_to_votes(texts_df, labeling_fns)
    examples_df = _with_posteriors(
        _sample_distinct_examples(texts_df, max_examples), labeling_fns, label_model
    )
    return ToxicityModel(
        labeling_fns, label_model, fit_term_model(examples_df, labeling_fns.terms)
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` per row, including duplicates and nulls."""
    configure_arrow_batch_size(docs_df.sparkSession)
    scored_df = docs_df.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs_df`` that score below ``threshold``."""
    configure_arrow_batch_size(docs_df.sparkSession)
    return docs_df.filter(model.score("text") < threshold)


def _parse_lexicon_entry(entry: str) -> str:
    term = normalize_text(entry.encode())
    return term.removesuffix(" ") if entry.endswith("*") else term


def _sample_gold_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    valid_df = (
        labels_df.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    sample_df = bounded_sample(valid_df, limit, ["doc_id"])
    return materialize(sample_df.groupBy("doc_id").agg(F.max("toxic").alias("label")))


def _sample_distinct_examples(texts_df: DataFrame, limit: int) -> DataFrame:
    """Sample texts and deduplicate them by minimum shingle hash.

    With near-duplicates left in, every rare word of a widely copied toxic text would look toxic.
    """

    def add_minhash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            minhashes = [
                SimilarityConfig().shingle_hashes(text)[:1].sum()
                for text in text_bytes(batch)
            ]
            yield batch.append_column(
                "family", np.array(minhashes, np.uint64).view(np.int64)
            )

    sample_df = bounded_sample(texts_df, limit, ["doc_id"]).select(
        "doc_id", "text", "label"
    )
    hashed_df = sample_df.mapInArrow(
        add_minhash, "doc_id bigint, text string, label int, family bigint"
    )
    first_example = F.min(F.struct("doc_id", "text", "label")).alias("example")
    return materialize(
        hashed_df.groupBy("family").agg(first_example).select("example.*")
    )


def _build_learned_lexicons(model: TermModel) -> dict[str, list[str]]:
    """Bucket the high-weight terms into lexicons by descending weight."""
    order = np.argsort(-model.weights, kind="stable")[
        : np.sum(model.weights >= LEXICON_WEIGHT)
    ]
    buckets = enumerate(np.array_split(order, LEARNED_LEXICONS), 1)
    return {
        f"learned_{n}": [model.terms[i] for i in ids] for n, ids in buckets if len(ids)
    }


def _fit_to_votes(texts_df: DataFrame, labeling_fns: LabelingFunctions) -> LabelModel:
    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(["votes", "label"]) for batch in labeling_fns.vote(batches)
        )

    votes_df = texts_df.select("text", "label").mapInArrow(
        compute_votes, "votes bigint, label int"
    )
    vote_counts = (
        votes_df.fillna({"label": UNKNOWN}).groupBy("votes", "label").count().collect()
    )
    vote_masks, labels, counts = (
        np.array(sorted(vote_counts), np.int64).reshape(-1, 3).T
    )
    trusted_mask = (1 << len(labeling_fns.lexicons)) - 1
    return fit_label_model(
        vote_masks, labels, counts, len(labeling_fns.names), trusted_mask
    )


def _with_posteriors(
    examples_df: DataFrame, labeling_fns: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    def add_target(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in labeling_fns.vote(batches):
            posterior = pa.array(label_model.posterior(batch["votes"].to_numpy()))
            target = pc.coalesce(batch["label"].cast(pa.float64()), posterior)
            yield batch.select(["doc_id", "text"]).append_column("target", target)

    return materialize(
        examples_df.mapInArrow(add_target, "doc_id bigint, text string, target double")
    )
