"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from statmill.llm import queries
from statmill.llm.pii import find_pii, fit_pii_model, redact_pii
from statmill.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    assert_native_plan,
    assert_rows,
    with_conflicting_columns,
    documents,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_personal_data_matches_reference_regexes_with_few_extra_spans(
    spark, medium_dir, model, monkeypatch
):
    monkeypatch.setattr(queries, "fit_pii_model", lambda _: model)
    report = queries.personal_data(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in report.collect()}
    n_docs_with_extra_spans = 0
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans, row = base_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        n_docs_with_extra_spans += row.spans != ",".join(expected_spans)
    assert not rows_by_id and n_docs_with_extra_spans < 10
    assert_native_plan(report)
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


def test_base_spans_match_reference_on_random_and_long_texts(spark, model):
    rng = random.Random(4)
    fragments = [
        *"0129.. -+@a😀(\n",
        "255",
        "256",
        "007",
        ".1",
        "a@b.c",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += ["1 " * 100_000, "a@b" + ".c" * 50_000, "é 10.0.0.1" * 5000]
    rows = find_pii(
        documents(spark, enumerate([*texts, "7" * 300_000 + " @"])), model
    ).collect()
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.spans if span.base] for row in rows
    }
    assert spans_by_doc.pop(len(texts)) == []
    for doc_id, text in enumerate(texts):
        assert sorted(spans_by_doc[doc_id]) == sorted(base_spans(text)), text[:200]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 5500).filter("doc_id >= 4000")
    true_spans = {
        (row.doc_id, *span) for row in held_out_df.collect() for span in row.spans
    }
    predicted_spans = {
        (row.doc_id, *span[:3])
        for row in find_pii(held_out_df, model).collect()
        for span in row.spans
    }
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redaction_uses_context_and_preserves_other_columns(spark, model):
    cases = [
        ("😀 call 555-123-4567 or ann@example.org.", "😀 call [PHONE] or [EMAIL]."),
        ("order 555-123-4567 of 2024-05-17", "order 555-123-4567 of 2024-05-17"),
        ("ssn: 123-45-6789, bob [at] example [dot] org", "ssn: [NATIONAL_ID], [EMAIL]"),
        ("pay DE89 3704 0044 0532 0130 00 now", "pay [IBAN] now"),
        ("x 10.0.0.1@example.org y", "x [EMAIL][IP] y"),
        ("not a card: 4111111111111112", "not a card: 4111111111111112"),
        *[(None, None), ("", "")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases])
    )
    redacted = redact_pii(docs, model)
    assert redacted.columns == docs.columns
    assert_rows(
        redacted.select("text", "spans"), [(text, "extra") for _, text in cases]
    )
    assert find_pii(documents(spark, []), model).isEmpty()
