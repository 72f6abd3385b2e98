"""PII detection and redaction with boosted trees over candidate spans.

Generators propose spans, gradient-boosted trees score each from its format and context, and a
threshold per kind on the calibrated score selects those to redact. The fitted trees are compiled to
one SQL expression, so inference needs neither a Python UDF nor a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.expressions import bind, null_to_empty, prefix_scan, substrings
from statmill.llm.joins import edit_texts
from statmill.llm.pii_candidates import PII_KINDS, candidates
from statmill.llm.training import bounded_sample, calibrate, sigmoid
from statmill.storage.scratch import materialize

TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PiiModel:
    """The margin SQL for a candidate ``c``, calibration parameters, and per-kind thresholds."""

    margin_sql: str
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_pii_model(
    annotated: DataFrame, max_examples: int = 20_000, min_precision: float = 0.97
) -> PiiModel:
    """Train on at most ``max_examples`` rows of ``doc_id``, ``text`` and ground-truth ``spans``.

    A third of the rows is held out to calibrate the scores and to choose, for each kind, the
    lowest threshold (at least 0.5) at which the selected spans reach ``min_precision``.
    ``pii_examples.generate_synthetic_examples`` provides initial training data.
    """
    sample = materialize(bounded_sample(annotated, max_examples, ["doc_id"]))
    span = F.struct("c.kind", "c.start", "c.end")
    examples = materialize(
        sample.select(
            "doc_id", "spans", F.explode(candidates(null_to_empty("text"))).alias("c")
        ).select(
            "c",
            F.array_contains("spans", span)
            .eqNullSafe(True)
            .cast("double")
            .alias("label"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0).alias(
                "calibrates"
            ),
        )
    )
    training = examples.filter("NOT calibrates").select(
        "label", array_to_vector(F.col("c.features")).alias("features")
    )
    gbt = GBTClassifier(
        maxIter=16, maxDepth=5, stepSize=0.5, minInstancesPerNode=3, seed=0
    )
    margin_sql = _compile_trees_to_sql(gbt.fit(training))

    holdout = examples.filter("calibrates AND NOT c.base")
    rows = holdout.selectExpr("c.kind", f"{margin_sql} AS margin", "label").collect()
    kinds, margins, labels = (
        np.array([row[field] for row in rows]) for field in range(3)
    )
    slope, intercept = calibrate(
        np.column_stack([margins, np.ones(len(rows))]), labels > 0
    )
    scores = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(margin_sql, float(slope), float(intercept), thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``base``, ``score``) per row.

    Offsets are zero-based code points, ends are exclusive, and spans are sorted by start.
    *Base* spans are always selected: plain e-mail addresses, IPv4 addresses, runs of 16 to 19
    digits that pass the Luhn check, and phone numbers with a country code. The model adds other
    spans unless a selected span already covers them. For identical ranges, the base or
    higher-scoring span is kept.

    A null or empty text has no spans. Duplicate rows and null ids each produce an output row, and
    empty input gives empty output.
    """
    return _with_spans(docs.select("doc_id", "text"), F.col("text"), model).select(
        "doc_id", "spans"
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span from ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``."""
    spans = F.col("spans")

    def redact(text: Column) -> Column:
        starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        ends = F.array_append(spans["start"], F.length(text))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )
        placeholders = F.transform(
            spans, lambda span: F.format_string("[%s]", F.upper(span["kind"]))
        )
        parts = F.zip_with(
            substrings(text, gaps), placeholders, lambda a, b: F.concat_ws("", a, b)
        )
        return F.concat_ws("", parts)

    detected = _with_spans(
        docs.select(F.struct("*").alias("doc")), F.col("doc.text"), model
    )
    return edit_texts(detected, F.size(spans) > 0, redact).select("doc.*")


def _with_spans(df: DataFrame, text: Column, model: PiiModel) -> DataFrame:
    thresholds = F.create_map(
        *(F.lit(part) for pair in model.thresholds.items() for part in pair)
    )

    def score_candidate(candidate: Column, margin: Column) -> Column:
        score = 1 / (1 + F.exp(-(model.slope * margin + model.intercept)))
        return candidate.dropFields("features").withField("score", score)

    margins = F.expr(f"transform(candidates, c -> {model.margin_sql})")
    selected = F.filter(
        F.zip_with("candidates", margins, score_candidate),
        lambda span: span["base"] | (span["score"] >= thresholds[span["kind"]]),
    )
    with_candidates = df.withColumn("candidates", bind(null_to_empty(text), candidates))
    return with_candidates.withColumn("spans", _drop_nested_spans(selected))


def _drop_nested_spans(spans: Column) -> Column:
    """Sort the spans and drop non-base spans contained in an earlier span."""

    def add_sort_key(span: Column) -> Column:
        sort_key = F.array(
            span["start"], -span["end"], -span["base"].cast("int"), -span["score"]
        )
        return F.struct(sort_key.alias("rank"), span.alias("span"))

    def drop_covered(ordered: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(ordered["end"], F.greatest), 0)
        retained = F.zip_with(
            ordered, max_ends, lambda s, end: F.when(s["base"] | (s["end"] > end), s)
        )
        return F.filter(retained, lambda span: span.isNotNull())

    return bind(F.sort_array(F.transform(spans, add_sort_key))["span"], drop_covered)


def _compile_trees_to_sql(model: GBTClassificationModel) -> str:
    def compile_node(lines: Iterator[str]) -> str:
        line = next(lines)
        if split := TREE_SPLIT_PATTERN.match(line):
            left = compile_node(lines)
            _ = next(lines)
            right = compile_node(lines)
            return f"if(c.features[{split[1]}] <= {split[2]}D, {left}, {right})"
        return f"{line.removeprefix('Predict: ')}D"

    trees = (
        map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in model.trees
    )
    return " + ".join(
        f"{w}D * {compile_node(tree)}" for w, tree in zip(model.treeWeights, trees)
    )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        selected_labels = labels[scores >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return float(threshold)
    return 1.0
