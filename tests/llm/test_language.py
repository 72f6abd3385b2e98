import string

import numpy as np
import pytest

from statmill.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from statmill.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    assert_rows,
    with_conflicting_columns,
    documents,
    create_df,
    random_text,
    collect_sorted_rows,
)

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages with overlapping alphabets.
ALPHABETS = {
    f"l{n}": (string.ascii_lowercase + "éñßжд")[2 * n : 2 * n + 12] for n in range(9)
}


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (random_text(80, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(25)
    ]
    samples += [
        (None, "l0"),
        ("123", "digits"),
        (random_text(50, 0), None),
        *[samples[0]] * 120,
    ]
    rows = [(n or None, *row) for n, row in enumerate(samples)]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, rows, SCHEMA)), max_per_language=100
    )


@pytest.mark.parametrize("n_languages, errors", [(4, 1), (6, 7), (40, 5)])
def test_decoding_corrects_bit_errors(n_languages, errors):
    codewords = build_codewords(n_languages)
    flip_mask = (
        np.random.default_rng(0).random(codewords.shape).argsort(axis=1) < errors
    )
    decoder = LanguageModel([], codewords, np.zeros(0), np.ones(codewords.shape))
    nearest = decoder.distances(
        3.0 * np.where(flip_mask, -codewords, codewords)
    ).argmin(axis=1)
    assert nearest.tolist() == list(range(n_languages))


def test_held_out_accuracy(spark, medium_dir):
    ground_truth = read_table(spark, medium_dir, "documents")
    rows = (
        predicted_languages(spark, medium_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98


def test_identifies_languages_and_flags_unknown_script_as_ambiguous(spark, model):
    rows = [
        (n, random_text(30, "new", alphabet).upper())
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    predictions = identify_languages(documents(spark, [*rows, (99, "漢字")]), model)
    assert_rows(
        predictions.filter("NOT ambiguous").select("doc_id", "lang_pred"),
        enumerate(ALPHABETS),
    )


def test_edge_case_documents_are_classified_independently_on_full_text(spark, model):
    long_text = f"{random_text(2000, 1, ALPHABETS['l0'])} {random_text(200_000, 2, ALPHABETS['l7'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ½"),
        (None, long_text),
        (5, "abc dea"),
        (5, "abc dea"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = identify_languages(docs, model)
    expected = [(1, "und"), (2, "und"), (3, "und"), (None, "l7"), (5, "l0"), (5, "l0")]
    assert_rows(predictions.select("doc_id", "lang_pred"), expected)
    coalesced_predictions = identify_languages(docs.coalesce(1), model)
    assert [
        row[2] for row in collect_sorted_rows(coalesced_predictions)
    ] == pytest.approx([row[2] for row in collect_sorted_rows(predictions)])


def test_handles_zero_or_one_training_language(spark):
    docs = documents(spark, [(1, "words")])
    empty_model = fit_language_model(create_df(spark, [], SCHEMA))
    assert_rows(identify_languages(docs, empty_model), [(1, "und", 0.0, True)])
    monolingual_model = fit_language_model(
        create_df(spark, [(1, "some text", "en")], SCHEMA)
    )
    assert_rows(identify_languages(docs, monolingual_model), [(1, "en", 1.0, False)])
    assert identify_languages(documents(spark, []), monolingual_model).isEmpty()
