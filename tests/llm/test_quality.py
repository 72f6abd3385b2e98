import numpy as np
import pytest

from statmill.llm.quality import fit_prior, evaluate_quality
from statmill.llm.queries import quality_verdicts
from tests.llm.corpus import (
    assert_native_plan,
    assert_rows,
    assert_matches_sql,
    with_conflicting_columns,
    create_df,
    random_text,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_quality_verdicts_matches_reference_sql_and_keeps_good_sources(
    spark, medium_dir
):
    verdicts = quality_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts, "quality_measures", medium_dir)
    assert verdicts.filter("kept = base_failed").isEmpty()
    assert_native_plan(verdicts)


def test_quality_metrics_for_edge_case_texts(spark):
    long_text = random_text(100_000, 1)
    half_repeated = f"{random_text(25, 2)} {random_text(50, 3)} {random_text(25, 2)}"
    cases = [
        (None, 0, 0, 0, 0, 0, True),
        (" \n \n", 0, 0, 0, 0, 0, True),
        ("a a a", 3, 3, 0, 0, 0, True),
        ("a a a a", 4, 4, 0, 0, 4, True),
        ("a b c x A b c a\tb\x0bc", 10, 10, 0, 0, 6, True),
        ("😀# <\n😀# <\n😀# < ", 3, 12, 6, 1, 0, True),
        (half_repeated, 100, len(half_repeated) - 99, 0, 0, 50, False),
        (
            f"{long_text}\n{long_text}",
            200_000,
            2 * (len(long_text) - 99_999),
            0,
            1,
            200_000,
            True,
        ),
    ]
    rows = [(n, case[0], None) for n, case in enumerate(cases)] + [
        (None, None, None)
    ] * 2
    quality_df = evaluate_quality(
        with_conflicting_columns(create_df(spark, rows, SCHEMA))
    )
    expected = [(n, *case[1:], not case[-1]) for n, case in enumerate(cases)]
    assert_rows(
        quality_df.select(quality_df.columns[:8]),
        expected + [(None, 0, 0, 0, 0, 0, True, False)] * 2,
    )


def test_rejects_good_pages_from_low_quality_host_unless_sample_is_small(
    spark, either_join
):
    hosts = {f"sound{n}": (1 + n % 3, 18) for n in range(30)}
    hosts |= {"farm": (60, 20), "small": (3, 1), "hot": (30, 400), None: (9, 1)}
    texts = [
        (text, host)
        for host, (n_bad, n_good) in hosts.items()
        for text in ["junk"] * n_bad + [random_text(60, 0)] * n_good
    ]
    quality_df = evaluate_quality(
        create_df(spark, [(n, *row) for n, row in enumerate(texts)], SCHEMA)
    )
    assert_rows(
        quality_df.filter("NOT kept AND NOT base_failed").groupBy("host").count(),
        [("farm", 20)],
    )


def test_fit_prior_recovers_parameters_across_host_sizes(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 8000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    hosts = create_df(
        spark,
        list(zip(doc_counts.tolist(), failure_counts.tolist())),
        "n_docs bigint, n_failed bigint",
    )
    assert fit_prior(hosts) == pytest.approx((0.2, 15), rel=0.15)


def test_empty_input(spark):
    assert evaluate_quality(create_df(spark, [], SCHEMA)).isEmpty()
