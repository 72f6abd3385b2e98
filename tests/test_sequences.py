"""Test that sequence operators match an ordered per-key scan for any number of spans."""

import random
from itertools import groupby

import pytest

from statmill.operators.sequences import _with_span, collapse_runs, with_previous
from tests.builders import as_multiset, day

SCHEMA = "key string, time timestamp_ntz, id int, value string, weight int"
ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted rows with one hot key, tied timestamps, nulls and runs of varying length."""
    rng = random.Random(2)
    sort_keys = sorted(
        (rng.choice("aaaaabcd"), day(rng.randrange(400) / 2000), i) for i in range(600)
    )
    rows = [("0", day(-30000), 0, None, 1)]
    value = None
    for sort_key in sort_keys:
        value = rng.choice(["x", "y", None]) if rng.random() < 0.4 else value
        rows.append((*sort_key, value, rng.randrange(5)))
    return rows


@pytest.mark.parametrize("spans", [None, 1, 7, 150])
def test_with_previous_returns_previous_non_null_value(spark, events, spans):
    expected, last_values = [], {}
    for row in events:
        expected.append((*row, last_values.get(row[0])))
        last_values[row[0]] = row[3] or last_values.get(row[0])

    df = spark.createDataFrame(events[::-1], SCHEMA)
    actual = with_previous(df, ["key"], ORDER, {"before": "value"}, spans)
    assert as_multiset(actual) == as_multiset(expected)


@pytest.mark.parametrize("spans", [None, 1, 7, 40, 600])
def test_collapse_runs_merges_consecutive_equal_values(spark, events, spans):
    expected = []
    for _, key_rows in groupby(events, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (*run[0][:4], sum(row[4] for row in run), run_number, end_time)
            )

    df = spark.createDataFrame(events[::-1], SCHEMA)
    actual = collapse_runs(df, ["key"], ORDER, "value", ["weight"], spans)
    assert as_multiset(actual) == as_multiset(expected)


def test_hot_key_with_identical_timestamps_is_split_across_spans(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "TIMESTAMP_NTZ '2025-04-01' AS time", "id"
    )
    span_sizes = _with_span(df, ["key", *ORDER], 30).groupBy("key", "_span").count()
    assert span_sizes.agg({"count": "max"}).first()[0] < 600
