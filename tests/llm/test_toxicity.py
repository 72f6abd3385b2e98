import random

import numpy as np
import pytest

from statmill.llm.label_model import UNKNOWN, fit_label_model
from statmill.llm.queries import held_out, read_table, toxicity_scores
from statmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_rows,
    with_conflicting_columns,
    documents,
    create_df,
    collect_sorted_rows,
    random_words,
)

VOCABULARY = random_words(300, "vocabulary")


def generate_synthetic_text(seed: int, toxic_terms: list[str]) -> str:
    """Return random words plus three samples from ``toxic_terms``, if any. Insults are synthetic."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(VOCABULARY, k=60)
        + rng.choices(toxic_terms, k=3 * bool(toxic_terms))
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    tpr = np.array([0.7, 0.6, 0.5, 0.5, 0.3])
    fpr = np.array([0.02, 0.03, 0.01, 0.1, 0.3])
    votes = rng.random((len(true_labels), 5)) < np.where(true_labels[:, None], tpr, fpr)
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        patterns, np.full(len(patterns), UNKNOWN), counts, 6, trusted=0b111
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        votes[true_labels].sum(0) / votes.sum(0), abs=0.05
    )
    assert model.correlations[4, 5] > 0.99 and model.partners[5] == 4
    assert model.posterior(np.array([0b110000, 0b000111])) == pytest.approx(
        [0, 1], abs=0.05
    )


def test_held_out_f1_exceeds_threshold_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_table(spark, medium_dir, "labels")
    scored = toxicity_scores(spark, medium_dir)
    held_out_rows = scored.filter("held_out").join(labels, "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert (
        2 * true_positives / sum(row.toxic + row.predicted for row in held_out_rows)
        > 0.75
    )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored)


def test_weak_supervision_learns_terms_unknown_to_labeling_functions(spark):
    toxic_terms = ["idiot", "scum", "shut up", "bastard", "grobnik"]
    docs = documents(
        spark,
        [
            (n, generate_synthetic_text(n, toxic_terms * (n % 6 == 0)))
            for n in range(900)
        ],
    )
    unseen_docs = documents(
        spark,
        [
            (1, generate_synthetic_text(-1, ["Grobnik!"])),
            (2, generate_synthetic_text(-2, [])),
        ],
    )
    scored = score_toxicity(unseen_docs, fit_toxicity(docs))
    assert_rows(scored.select("doc_id", "predicted"), [(1, 1), (2, 0)])


def test_learns_stems_from_labels_despite_edge_cases_and_duplicates(spark):
    toxic_terms = [f"zorbl{suffix}" for suffix in random_words(200, "endings")]
    rows = [
        (n, generate_synthetic_text(n, toxic_terms * (n % 6 == 0))) for n in range(300)
    ]
    rows += [(n, f"{rows[0][1]} harmless") for n in range(600, 1500, 6)]
    edge_case_rows = [
        (None, None),
        (-1, None),
        (-1, ""),
        (-2, "harmless"),
        (-3, " ".join(VOCABULARY * 500)),
    ]
    toxic_rows = [
        (-4, "«ZORBLESS»"),
        (-4, "«ZORBLESS»"),
        (-5, " ".join(VOCABULARY * 200 + toxic_terms * 10)),
    ]
    labels = [(n, int(n % 6 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, rows + edge_case_rows)),
        with_conflicting_columns(create_df(spark, labels, "doc_id bigint, toxic int")),
    )
    docs = with_conflicting_columns(documents(spark, edge_case_rows + toxic_rows))
    assert drop_toxic(docs, model).columns == docs.columns
    assert_rows(drop_toxic(docs, model).select("doc_id", "text"), edge_case_rows)
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert (
        score_toxicity(documents(spark, [(1, "any text")]), model).first().predicted
        == 0
    )
