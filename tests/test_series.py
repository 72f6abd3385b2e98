import numpy as np
import pytest

from statmill.plans.series.patterns import seasonal_adjustment, series_break_detection
from statmill.plans.series.quarterly import (
    fill_series_gaps,
    growth_rates,
    rebase_indexes,
)
from statmill.storage.tables import Table
from tests.builders import as_multiset, observation, catalog_entry, series_observations

SEASONAL_PATTERN = np.array([3.0, -1.0, -4.0, 2.0])


def test_growth_rates_use_latest_numeric_value_and_are_null_across_gaps(spark, inputs):
    revisions = [
        observation("S", 2000, "Q04", value, released)
        for value, released in [(9, -1), (3, 0), ("-", 1)]
    ]
    rows = series_observations("S", 2000, [0, 1, 2, 4, 5, None, 3]) + revisions
    inputs.add(observations=rows, series_catalog=[catalog_entry("S")])
    rates = growth_rates(spark, inputs.dir).sort("year", "period").collect()
    assert [row.qoq_pct for row in rates] == [None, None, 100, 100, 25, None]
    assert [row.yoy_pct for row in rates] == [None, None, None, None, None, 50]
    assert [row.moving_mean for row in rates] == [None, None, None, 1.75, 3, None]


def test_fill_series_gaps_interpolates_across_years_without_extrapolating(
    spark, inputs
):
    rows = series_observations("S", 2000, [None, 0, *[None] * 7, 8, "-", 0, "-"])
    inputs.add(observations=rows)
    filled = fill_series_gaps(spark, inputs.dir).sort("year", "period").collect()
    assert [row[3:] for row in filled] == [(7, 0, step) for step in range(1, 8)] + [
        (1, 8, 4)
    ]
    assert (filled[0][1:3], filled[-1][1:3]) == ((2000, "Q03"), (2002, "Q03"))


def test_rebase_requires_complete_nonzero_base_year(spark, inputs):
    series_values = {
        "whole": [1, 2, 2, 3, 5],
        "holed": [1, None, 2, 3, 5],
        "zero": [1, -1, 1, -1, 5],
    }
    inputs.add(
        observations=[
            row
            for series_id, values in series_values.items()
            for row in series_observations(series_id, 2001, values)
        ],
        series_catalog=[catalog_entry(series_id) for series_id in series_values],
    )
    rebased = rebase_indexes(spark, inputs.dir, base_year=2001).select(
        "series_id", "rebased"
    )
    assert as_multiset(rebased) == as_multiset(
        [("whole", level) for level in (50, 100, 100, 150, 250)]
    )


def test_seasonal_adjustment_removes_pure_seasonal_pattern(spark, inputs):
    trend = 100 + np.arange(16.0)
    rows = series_observations("S", 2000, trend + np.tile(SEASONAL_PATTERN, 4))
    rows += series_observations("short", 2000, trend[:7])
    inputs.add(
        observations=rows, series_catalog=[catalog_entry("S"), catalog_entry("short")]
    )
    adjusted = seasonal_adjustment(spark, inputs.dir).sort("year", "period").collect()
    assert [row.adjusted for row in adjusted] == pytest.approx(trend)


def test_detects_injected_breaks_and_ignores_outliers_and_gaps(spark, inputs):
    rng = np.random.default_rng(6)
    rows = []
    expected = {}
    for series_num in range(120):
        series_id = f"S{series_num}"
        start = int(rng.integers(6, 30))
        is_index = series_num % 2 == 0
        shift = rng.choice([-15, 15]) * (series_num % 3 == 0)
        values = 100 + rng.normal(0.5, 0.8, 60).cumsum() + np.tile(SEASONAL_PATTERN, 15)
        values[start:] = (
            values[start:] * (1 + shift / 100) if is_index else values[start:] + shift
        )
        values[rng.integers(36, 60)] *= 10
        rows += series_observations(
            series_id, 2000, [None if 40 <= i < 43 else v for i, v in enumerate(values)]
        )
        if shift:
            unit = "percent" if is_index else "points"
            expected[series_id, 2000 + start // 4, f"Q0{start % 4 + 1}", unit] = shift
    rows += series_observations("flat", 2000, [0] * 40) + series_observations(
        "even", 2000, np.arange(40) / 10
    )
    inputs.add(
        observations=rows,
        series_catalog=[catalog_entry(f"S{n}") for n in range(0, 120, 2)],
    )

    breaks = series_break_detection(spark, inputs.dir).collect()
    actual = {
        (row.series_id, row.year, row.period, row.unit): row.shift for row in breaks
    }
    assert actual == pytest.approx(expected, abs=3)


def test_detects_breaks_in_short_sparse_and_annual_series_and_reports_skipped_series(
    spark, inputs, target
):
    values = (
        100
        + np.random.default_rng(1).normal(0.5, 0.8, 40).cumsum()
        + 40 * (np.arange(40) >= 8)
    )
    seasonal = values + np.tile(SEASONAL_PATTERN, 10)
    rows = series_observations(
        "no Q03", 2000, [None if i % 4 == 2 else v for i, v in enumerate(seasonal)]
    )
    rows += series_observations("short", 2000, values[:14]) + series_observations(
        "tiny", 2000, values[5:11]
    )
    rows += [
        observation("annual", 1994 + i, "Q05", value)
        for i, value in enumerate(values[:30])
    ]
    inputs.add(
        observations=[*rows, observation("withheld", 2000, "Q01", "-")],
        series_catalog=[],
    )

    breaks = series_break_detection(spark, inputs.dir, target=target)
    assert as_multiset(breaks.select("series_id", "year", "period")) == as_multiset(
        [("no Q03", 2002, "Q01"), ("short", 2002, "Q01"), ("annual", 2002, "Q05")]
    )
    skipped_series = Table(spark, f"{target}/unjudged_series").read()
    assert as_multiset(skipped_series) == as_multiset([("tiny", 6), ("withheld", 0)])
