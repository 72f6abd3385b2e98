import numpy as np
import pytest
from pyspark.sql import functions as F

from statmill.llm.bloom import build_duplicate_filters, seen_twice
from statmill.llm.line_dedup import LineDedupRule, dedup_lines, drop_repeated_lines
from statmill.llm.queries import repeated_lines
from tests.llm.corpus import (
    assert_rows,
    assert_matches_sql,
    with_conflicting_columns,
    documents,
    random_text,
)

BOILERPLATE_LINE = "Subscribe to our newsletter for more news"


def test_repeated_lines_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(repeated_lines(spark, medium_dir), "repeated_lines", medium_dir)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = (
        spark.range(50_000)
        .union(spark.range(300))
        .union(spark.range(-600, 0).select(F.expr("-1 + id DIV 3")))
    )
    bloom_filter = seen_twice(
        ids.select(F.xxhash64("id").alias("hash")), 70_000, max_bytes=1 << 20
    )
    hash_counts = ids.groupBy(F.xxhash64("id")).count().collect()
    hashes = np.array([h for h, _ in hash_counts])
    is_duplicate = np.array([n > 1 for _, n in hash_counts])
    is_candidate = build_duplicate_filters(bloom_filter, hashes)
    assert is_duplicate.sum() == 500 and is_candidate[is_duplicate].all()
    assert is_candidate[~is_duplicate].mean() < 0.03
    assert seen_twice(ids.toDF("hash"), 70_000, max_bytes=100).nbytes <= 100


def test_dedup_ignores_padding_and_ascii_case_and_uses_document_frequency(
    spark, either_join
):
    short = "é" * 39
    accented = "É" * 40
    rare = "r" * 40
    rows = [
        (n, f"{short}\n{accented.lower() if n else accented}\nown {n}")
        for n in range(5)
    ]
    rows += [(n, f"{rare}\n{rare}") for n in range(5, 9)]
    boilerplate_rows = [
        (10, f" \t{BOILERPLATE_LINE}\r\na"),
        (11, f"b\n{BOILERPLATE_LINE.upper()}\n"),
        (12, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    boilerplate_rows += [
        (13, BOILERPLATE_LINE),
        (14, f"{BOILERPLATE_LINE}\nc\n{BOILERPLATE_LINE}"),
    ]
    expected = [
        (n, text.count("\n") + 1, 0, text) for n, text in [*rows, boilerplate_rows[-1]]
    ]
    expected += [(10, 2, 1, "a"), (11, 3, 1, "b\n"), (12, 2, 2, ""), (13, 1, 1, "")]
    assert_rows(dedup_lines(documents(spark, rows + boilerplate_rows)), expected)


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_dedup_handles_edge_cases_and_saturated_bloom_filter(spark, filter_bytes):
    long_text = "\n".join(random_text(8, n) for n in range(30_000))
    rows = [
        (1, BOILERPLATE_LINE),
        (2, f"{long_text}\n{BOILERPLATE_LINE}"),
        (3, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
        (3, f"x\n{BOILERPLATE_LINE}"),
    ]
    rows += [(None, BOILERPLATE_LINE), (4, None), (5, "")]
    rule = LineDedupRule(
        min_documents=3, newest_first=False, max_filter_bytes=filter_bytes
    )
    assert_rows(
        dedup_lines(with_conflicting_columns(documents(spark, rows)), rule),
        [
            (1, 1, 0, BOILERPLATE_LINE),
            (2, 30_001, 1, long_text),
            (3, 1, 1, ""),
            (3, 1, 1, ""),
            (3, 2, 1, "x"),
        ]
        + [(None, 1, 1, ""), (4, 1, 0, ""), (5, 1, 0, "")],
    )


def test_drop_repeated_lines_preserves_schema_and_drops_only_emptied_documents(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE}\n "),
        (2, f"own\n{BOILERPLATE_LINE}"),
        (3, BOILERPLATE_LINE),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.lit(99).cast("bigint")
    )
    deduped_df = drop_repeated_lines(docs, LineDedupRule(min_documents=2))
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text", "n_chars", "dropped"),
        [
            (2, "own", 3, "extra"),
            (3, BOILERPLATE_LINE, 99, "extra"),
            (4, None, 99, "extra"),
            (5, "", 99, "extra"),
        ],
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
