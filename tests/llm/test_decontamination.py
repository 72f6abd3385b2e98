import random
import re

import pytest

from statmill.llm import decontamination, joins
from statmill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from statmill.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    assert_native_plan,
    assert_rows,
    assert_matches_sql,
    with_conflicting_columns,
    documents,
    create_df,
    random_text,
)


def create_items_df(spark, rows):
    return create_df(spark, list(rows), "item_id bigint, text string")


def brute_force(doc_id, text, items, ngram_size):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(ngram_size, len(item := tokenize(item)))
        ngrams = [
            item[start : start + size] for start in range(len(item) - size + 1) if size
        ]
        for start in (
            start
            for start in range(len(tokens))
            if tokens[start : start + size] in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return doc_id, len(tokens), sorted(matched_positions), sorted(matched_ids - {None})


def test_benchmark_overlap_matches_sql_spec(spark, small_dir):
    overlap = benchmark_overlap(spark, small_dir)
    assert_matches_sql(overlap, "benchmark_overlap", small_dir)
    assert not overlap.filter("contaminated").isEmpty()
    assert_native_plan(overlap)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 3000])
def test_short_items_and_block_boundaries_match_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)

    def make_text(count: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(count)
        )

    items = [(n, make_text(rng.randint(2, 12))) for n in range(15)] + [
        (None, make_text(3)),
        (20, None),
        (21, "?"),
    ]
    rows = [(n, make_text(rng.randint(0, 40))) for n in range(200)] + [
        (None, make_text(30)),
        (300, None),
    ]
    result = find_contamination(
        with_conflicting_columns(documents(spark, rows * 2)),
        create_items_df(spark, items * 2),
        4,
    )
    assert_rows(result, [brute_force(*row, items, 4) for row in rows])


def test_removes_contaminated_documents_or_spans(spark):
    question = random_text(12, "question")
    long_text = random_text(150_000, "long")
    rows = [
        (1, f"» Before, {question.upper()}! After."),
        (2, f"{long_text} {question}"),
        (3, "Clean."),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = create_items_df(spark, [(9, question)])
    filtered = drop_contaminated(docs, items)
    redacted = remove_contaminated_spans(docs, items)
    assert filtered.columns == redacted.columns == docs.columns
    assert_rows(filtered.select("doc_id", "text"), rows[2:])
    assert_rows(
        redacted.select("doc_id", "text"),
        [(1, "» Before, After."), (2, f"{long_text} "), *rows[2:]],
    )


def test_handles_empty_tables(spark):
    assert_rows(
        find_contamination(documents(spark, [(1, "a b")]), create_items_df(spark, [])),
        [(1, 2, [], [])],
    )
    assert find_contamination(
        documents(spark, []), create_items_df(spark, [(1, "a")])
    ).isEmpty()
