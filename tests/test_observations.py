import pytest

from statmill.plans.observations import revisions
from statmill.plans.observations.profiling import (
    QUANTILES,
    approx_series_counts,
    approx_value_quantiles,
)
from statmill.plans.observations.quality import (
    preview_observations,
    validate_observations,
)
from statmill.specs import build_spec_sql
from statmill.storage.tables import KeyedTable, Table
from tests.builders import as_multiset, day, observation, update
from tests.comparison import assert_matches_spec, connect, run_spec


@pytest.fixture
def revised_dir(inputs) -> str:
    return inputs.add(
        observations=[
            *(
                observation(series_id, 2020, "Q01", 5, released=1)
                for series_id in "ABCD"
            ),
            observation("A", 2019, "Q01", 4, released=1),
            observation(" ", 2020, "Q01", 1),
        ],
        observation_updates=[
            update("A", 2020, "Q01", 3, released=3),
            update("A", 2020, "Q01", 9, released=2, received=30),
            update("B", 2020, "Q01", "-", released=2, received=10),
            update("C", 2020, "Q01", 1, released=1, received=20),
            update("D", 2020, "Q01", 9, released=0, received=40),
            update("E", 2020, "Q01", 7, released=2),
            update("E", 2020, "Q01", 6, released=50),
            update("E", "FY20", "Q01", 6, released=50),
        ],
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_merge_is_idempotent_for_any_batch_count(spark, revised_dir, target, batches):
    expected = [
        ("A", 3, "updated"),
        ("B", None, "updated"),
        ("C", 1, "updated"),
        ("D", 5, "base"),
    ]
    for _ in range(2):
        merged = revisions.merge_updates(
            spark, revised_dir, target=target, batches=batches
        )
        actual = merged.where("year = 2020").select("series_id", "value", "origin")
        assert as_multiset(actual) == as_multiset([*expected, ("E", 6, "inserted")])
    keyless = Table(spark, f"{target}/keyless_observations").read()
    assert as_multiset(keyless.select("series_id", "year")) == as_multiset(
        [(" ", "2020"), ("E", "FY20")]
    )


def test_batch_upserts_only_rows_that_supersede_earlier_batches(spark, inputs, target):
    # The duplicate rows and the rows with a null key or value are synthetic test cases.
    inputs.add(
        observations=[
            observation(series_id, 2020, "Q01", 5)
            for series_id in ("A", "A", "B", None)
        ],
        observation_updates=[
            *(
                update(series_id, 2020, "Q01", 6, released=2)
                for series_id in ("A", "C", None)
            ),
            update("A", 2020, "Q01", 9, released=1, received=3),
            update("B", 2020, None, 9, released=3),
            update("C", 2020, "Q01", 7, released=3),
            *[update("A", 2020, "Q01", None, released=4)] * 2,
            update("C", 2020, "Q01", 9, released=2, received=4),
        ],
    )
    for _ in range(2):
        merged = revisions.merge_updates(spark, inputs.dir, target=target)
        actual = merged.select("series_id", "value", "origin")
        assert as_multiset(actual) == as_multiset(
            [("A", None, "updated"), ("B", 5, "base"), ("C", 7, "inserted")]
        )
    commits = Table(spark, f"{target}/merged_observations").commits()
    assert [spark.read.parquet(commit.path).count() for commit in commits] == [
        2,
        2,
        1,
        1,
        0,
        0,
        0,
    ]


def test_merge_without_updates_returns_base_table(spark, inputs):
    inputs.add(observations=[observation("A", 2020, "Q01", 5)], observation_updates=[])
    merged = revisions.merge_updates(spark, inputs.dir)
    assert as_multiset(merged) == as_multiset([("A", 2020, "Q01", 5, day(0), "base")])


def test_as_of_query_excludes_updates_received_later(spark, revised_dir):
    as_of_df = revisions.observations_as_of(spark, revised_dir, moment=day(2)).where(
        "year = 2020"
    )
    assert dict(as_of_df.select("series_id", "value").collect()) == {
        "A": 5,
        "B": 5,
        "C": 5,
        "D": 5,
        "E": 7,
    }


def test_incremental_refresh_matches_full_rebuild(spark, revised_dir, target):
    changes = revisions.best_year_changes(spark, revised_dir, target=target)
    assert_matches_spec(changes, "best_year_changes", revised_dir)
    report = KeyedTable(spark, f"{target}/best_years", ["series_id"]).read()
    assert as_multiset(report) == as_multiset(
        [("A", 2019, 4), ("C", 2020, 1), ("D", 2020, 5), ("E", 2020, 6)]
    )


def test_refresh_drops_all_null_years_and_restores_them_on_update(
    spark, inputs, target
):
    # The duplicate rows and the rows with a null key or value are synthetic test cases.
    inputs.add(
        observations=[
            *(
                observation(series_id, 2020, "Q01", 5)
                for series_id in ("A", "A", "B", None)
            ),
            observation("A", 2019, "Q01", -4),
            observation("C", 2020, "Q01", None),
        ],
        observation_updates=[],
    )
    assert revisions.best_year_changes(spark, inputs.dir, target=target).isEmpty()

    inputs.add(
        observation_updates=[update(s, 2020, "Q01", None, 1) for s in (*"AABCD", None)]
    )
    changes = revisions.best_year_changes(spark, inputs.dir, target=target)
    assert as_multiset(changes) == as_multiset(
        [("A", 2020, 5, 2019, -4), ("B", 2020, 5, None, None)]
    )

    inputs.add(observation_updates=[update("B", 2020, "Q01", 5, released=2)])
    revisions.best_year_changes(spark, inputs.dir, target=target)
    report = KeyedTable(spark, f"{target}/best_years", ["series_id"]).read()
    assert as_multiset(report) == as_multiset([("A", 2019, -4), ("B", 2020, 5)])


def test_incremental_refresh_writes_only_changed_rows(spark, inputs, target):
    inputs.add(
        observations=[
            observation(s, year, "Q01", year - 2010)
            for s in "AB"
            for year in (2018, 2019)
        ],
        observation_updates=[update("A", 2019, "Q01", 1, released=1, received=1)],
    )
    changes = revisions.best_year_changes(spark, inputs.dir, target=target)
    assert as_multiset(changes) == as_multiset([("A", 2019, 9, 2018, 8)])

    inputs.add(
        observation_updates=[update("A", 2019, "Q01", 9, released=2, received=2)]
    )
    assert revisions.best_year_changes(spark, inputs.dir, target=target).isEmpty()
    report = KeyedTable(spark, f"{target}/best_years", ["series_id"])
    assert as_multiset(report.read()) == as_multiset([("A", 2019, 9), ("B", 2019, 9)])
    assert [commit.kind for commit in report.commits()] == [
        "full",
        "partial",
        "partial",
    ]
    assert len(Table(spark, f"{target}/base_figures").commits()) == 1


def test_revision_history_matches_spec_with_many_partitions(
    spark, small_dir, sql_settings
):
    sql_settings({"spark.sql.shuffle.partitions": "60"})
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_spec(
        revisions.revision_history(spark, small_dir), "revision_history", small_dir
    )


def test_validation_casts_valid_rows_and_quarantines_raw_invalid_rows(
    spark, inputs, target
):
    invalid_rows = {
        "no_series": observation("  ", "x", "x", "x"),
        "bad_year": observation("S", 2100, "x", "x"),
        "bad_period": observation("S", 2013, "q01", "x"),
        "missing_value": observation("S", 2013, "Q05", " -"),
        "bad_value": observation("S", 2013, "Q01", "NaN"),
    }
    inputs.add(
        observations=[
            observation("S  ", " 2013", "Q01 ", " +1.5", file_name=" f "),
            *invalid_rows.values(),
        ]
    )
    counts = validate_observations(spark, inputs.dir, target=target)

    assert as_multiset(counts) == as_multiset(
        [(" f ", "ok", 1), *(("f", reason, 1) for reason in invalid_rows)]
    )
    valid_df = Table(spark, f"{target}/valid_observations").read()
    assert as_multiset(valid_df) == as_multiset(
        [("S", 2013, "Q01", 1.5, None, " f ", day(0))]
    )
    quarantined_df = Table(spark, f"{target}/quarantined_observations").read()
    assert as_multiset(quarantined_df) == as_multiset(
        [(*raw, reason) for reason, raw in invalid_rows.items()]
    )


def test_preview_returns_up_to_five_source_rows_per_file(spark, inputs):
    rows = [observation(" S", 2000 + i, "Q01", "-", file_name="big") for i in range(50)]
    inputs.add(
        observations=rows + [observation(None, None, None, 1, file_name=" big")] * 2
    )
    preview_df = preview_observations(spark, inputs.dir)

    row_numbers = [("big", n) for n in range(1, 6)] + [(" big", 1), (" big", 2)]
    assert as_multiset(preview_df.select("file_name", "row_no")) == as_multiset(
        row_numbers
    )
    cleaned_rows = [("big", "S", 2000 + i, "Q01", None) for i in range(50)]
    cleaned_rows += [(" big", None, None, None, 1)] * 2
    assert as_multiset(preview_df.drop("row_no")) <= as_multiset(cleaned_rows)


def test_approx_series_counts_are_within_tolerance(spark, medium_dir):
    published_pdf = run_spec("published_lines", medium_dir).to_pandas()
    published_pdf = published_pdf[
        (published_pdf["series_id"].str.len() > 0) & published_pdf["year"].notna()
    ]
    groups = {None: published_pdf, **dict(list(published_pdf.groupby("year")))}

    estimates = approx_series_counts(spark, medium_dir).collect()
    assert len(estimates) == len(groups)
    for year, n_rows, estimate in estimates:
        assert n_rows == len(groups[year])
        assert estimate == pytest.approx(
            groups[year]["series_id"].nunique(), rel=0.03, abs=1
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, medium_dir):
    exact = connect(medium_dir).sql(f"""SELECT measure_code, duration_code, list(value)
            FROM ({build_spec_sql("published_lines")}) JOIN series_catalog USING (series_id)
            WHERE NOT isnan(value) GROUP BY ALL""")
    groups = {
        (measure, duration): values for measure, duration, values in exact.fetchall()
    }

    profiles = approx_value_quantiles(spark, medium_dir).collect()
    assert len(profiles) == len(groups)
    for row in profiles:
        values = groups[row.measure_code, row.duration_code]
        assert row.n_values == len(values)
        for name, probability in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (probability + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (probability - 0.002) * len(values) - 1
            )
