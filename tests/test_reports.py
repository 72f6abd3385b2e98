import pytest

from statmill.errors import MissingInputError
from statmill.plans.observations.quality import clean_observations
from statmill.plans.reports.daily import daily_refresh
from statmill.plans.reports.headline import (
    best_year_per_series,
    population_stats,
    run_reports,
    series_population_report,
)
from tests.builders import (
    as_multiset,
    data_file,
    download,
    get_file_mtimes,
    observation,
    page,
    response,
    series_observations,
    snapshot,
)
from tests.comparison import assert_matches_spec


def test_best_year_has_largest_sum(spark, inputs):
    rows = series_observations("PRS30006011", 1995, [1, 2, None, None, 3, 4])
    rows += series_observations("PRS30006012", 2000, [0, 8, None, None, 2, 3])
    best_years = best_year_per_series(spark, inputs.add(observations=rows))
    assert as_multiset(best_years) == as_multiset(
        [("PRS30006011", 1996, 7.0), ("PRS30006012", 2000, 8.0)]
    )


def test_reports_from_cleaned_table_match_spec(spark, small_dir, target):
    clean_observations(spark, small_dir, target=target)
    assert_matches_spec(
        run_reports(spark, small_dir, cleaned=target), "run_reports", small_dir
    )


def test_best_year_tie_break_ignores_floating_point_error(spark, inputs):
    rows = series_observations(" S ", 2000, [0.1, 0.2]) + series_observations(
        "S", 2001, [0.3]
    )
    best_years = best_year_per_series(spark, inputs.add(observations=rows))
    assert as_multiset(best_years) == as_multiset([("S", 2001, 0.3)])


def test_population_stats_use_year_range_from_latest_snapshot(spark, inputs):
    populations = {year: 100 + 10 * (year - 2013) for year in range(2012, 2020)}
    inputs.add(
        snapshot_files=[
            snapshot("a", populations, at=2),
            snapshot("z", {2013: 1}, at=1),
        ]
    )
    assert tuple(population_stats(spark, inputs.dir).first()) == pytest.approx(
        (125, 18.708287)
    )
    assert tuple(population_stats(spark, inputs.dir, end_year=2013).first()) == (
        100,
        None,
    )


def test_series_report_keeps_years_without_population(spark, inputs):
    matching_rows = [
        observation("PRS30006032   ", year, "Q01", "  1.9")
        for year in (2018, 2019, "FY13")
    ]
    excluded_rows = [
        observation("PRS300060321", 2018, "Q01", 5),
        observation("PRS30006032", 2018, "q01", 5),
    ]
    inputs.add(
        observations=matching_rows + excluded_rows,
        snapshot_files=[snapshot("s", {2018: 327167439, "?": 1})],
    )
    report = series_population_report(spark, inputs.dir).select(
        "year", "value", "population"
    )
    assert as_multiset(report) == as_multiset(
        [(2018, 1.9, 327167439), (2019, 1.9, None), (None, 1.9, None)]
    )


def test_missing_input_raises_before_any_write(spark, inputs, target):
    inputs.add(snapshot_files=[snapshot("s", {2018: 1}, country="XAB")])
    with pytest.raises(MissingInputError, match="observations"):
        run_reports(spark, inputs.dir, target=target)
    with pytest.raises(MissingInputError, match="XAA"):
        run_reports(spark, inputs.add(observations=[]), target=target)
    assert not get_file_mtimes(target)


def test_rerun_replaces_previous_reports(spark, inputs, target):
    inputs.add(
        observations=series_observations("S", 2018, [1, 2]),
        snapshot_files=[snapshot("s", {2018: 7})],
    )
    run_reports(spark, inputs.dir, target=target, series_id="S")
    assert as_multiset(
        run_reports(spark, inputs.dir, target=target, series_id="S", period="Q02")
    ) == as_multiset(
        [
            ("series", "S", 2018, "Q02", 2.0, 7, None, None),
            ("best_year", "S", 2018, None, 3.0, None, None, None),
            ("stats", None, None, None, None, None, 7.0, None),
        ]
    )


def test_daily_refresh_resumes_without_rerunning_completed_stages(
    spark, inputs, target, fail_write
):
    def add_source_data(run: int) -> None:
        content = data_file(("PRS30006032", 2018, "Q01", run))
        inputs.add(
            listing_pages=[page(run, ["a.Current"])],
            downloads=[download(run, run, "a.Current", content)],
            api_responses=[response(run, {2018: 100 * run}, at=run)],
        )

    def run_refresh(run_id: str) -> tuple:
        reports = daily_refresh(spark, inputs.dir, target=target, run_id=run_id)
        (row,) = reports.filter("report = 'series'").collect()
        return row.value, row.population

    overwritten_key = "population_data/XAA/population_data_20250402_000000.json"
    inputs.add(snapshot_files=[snapshot(overwritten_key, {2018: -1}, at=99)])
    add_source_data(1)
    fail_write("best_years")
    with pytest.raises(RuntimeError, match="killed"):
        run_refresh("monday")

    add_source_data(2)
    assert run_refresh("monday") == (1.0, 100)
    assert run_refresh("tuesday") == (2.0, 200)


def test_same_day_rerun_updates_reports_and_parses_only_new_data(spark, inputs, target):
    for run, period in enumerate(["Q01", "Q02"], start=1):
        files = {
            "a.Current": data_file(("PRS30006032", 2018, period, run)),
            "same.Current": data_file(("S", 2018, "Q01", 5)),
        }
        inputs.add(
            listing_pages=[page(run, list(files))],
            downloads=[
                download(10 * run + i, run, *file)
                for i, file in enumerate(files.items())
            ],
            api_responses=[response(run, {2018: 100 * run}, at=run)],
        )
        reports = daily_refresh(spark, inputs.dir, target=target, period=period)
        series = reports.filter("report = 'series'").select(
            "period", "value", "population"
        )
        assert as_multiset(series) == as_multiset([(period, run, 100 * run)])

    parsed = spark.read.parquet(f"{target}/observations/file_observations/*")
    assert parsed.filter("series_id = 'S'").count() == 1
    assert spark.read.parquet(f"{target}/indicators/handled_responses/*").count() == 2
