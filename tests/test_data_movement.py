"""Tests for shuffle and sort volume, based on metrics from Spark's executed plans."""

from collections.abc import Iterator

import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter

from statmill.operators import joins, ranking, sequences
from statmill.plans.observations import revisions
from statmill.sources import observations
from statmill.storage import scratch, tables
from statmill.streaming.observations import stream_best_year
from tests.builders import as_multiset, observation, update
from tests.comparison import assert_matches_spec

N_ROWS = 40_000


def _walk_plan(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    else:
        yield plan
        for index in range(plan.children().size()):
            yield from _walk_plan(plan.children().apply(index))


def count_shuffled_rows(df: DataFrame) -> int:
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.fixture
def keys_are_many(sql_settings, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 6000)
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_filter_by_large_key_set_shuffles_few_unmatched_rows(spark, keys_are_many):
    df = spark.range(N_ROWS).selectExpr("nullif(id, 100) AS id")
    matched_df = joins.filter_by_keys(df, spark.range(0, N_ROWS, 100))
    assert as_multiset(matched_df) == as_multiset(
        [(key,) for key in range(0, N_ROWS, 100) if key != 100]
    )
    assert count_shuffled_rows(matched_df) < N_ROWS / 10


def test_read_after_large_upsert_avoids_shuffling_unchanged_rows(
    spark, target, keys_are_many
):
    table = tables.KeyedTable(spark, target, ["id"])
    table.replace(spark.range(N_ROWS).selectExpr("id", "false AS changed"))
    changes = spark.range(0, N_ROWS, 200).selectExpr("id", "true AS changed")
    df = table.upsert(changes, remove=spark.range(1, N_ROWS, 200)).read()
    assert as_multiset(df) == as_multiset(
        [(key, key % 200 == 0) for key in range(N_ROWS) if key % 200 != 1]
    )
    assert count_shuffled_rows(df) < N_ROWS / 10


def test_sorted_current_observations_preaggregate_hot_key_and_shuffle_once(spark):
    versions_df = spark.range(N_ROWS).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS series_id",
        "2020 AS year",
        "'Q01' AS period",
        "id AS released_at",
        "id AS received_at",
        "double(id) AS value",
    )
    current_df = observations.get_current_observations(versions_df).sort(
        observations.OBSERVATION_KEY
    )
    expected = {str(key): key for key in range(1, N_ROWS, 2)} | {"0": N_ROWS - 2}
    assert [(row.series_id, row.value) for row in current_df.collect()] == sorted(
        expected.items()
    )
    assert count_shuffled_rows(current_df) < N_ROWS * 0.6


def test_revision_history_merges_partial_results_only_for_hot_keys(
    spark, inputs, monkeypatch
):
    n_keys, materialized_counts = 8000, []
    inputs.add(
        observations=[observation(f"S{i}", 2020, "Q01", 1) for i in range(n_keys)],
        observation_updates=[
            *(
                update("S0", 2020, "Q01", i // 7, released=i // 2, received=i)
                for i in range(300)
            ),
            *(
                update(f"S{i}", 2020, "Q01", value, released, received)
                for i in range(0, n_keys, 40)
                for value, released, received in [
                    (2, 0, 0),
                    (9, 1, 1),
                    ("-", 1, 2),
                    ("-", 2, 2),
                ]
            ),
        ],
    )

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_df = scratch.materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(sequences, "materialize", materialize_spy)
    history = revisions.revision_history(spark, inputs.dir)
    assert_matches_spec(history, "revision_history", inputs.dir)
    assert 0 < sum(materialized_counts) < n_keys / 4


def test_collapse_runs_shuffles_unskewed_keys_once(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id DIV 4 AS key", "id AS time", "id % 4 = 2 AS value", "1L AS weight"
    )
    runs = sequences.collapse_runs(df, ["key"], ["time"], "value", ["weight"])
    assert as_multiset(runs) == as_multiset(
        [
            (key, 4 * key + start, start == 2, weight, run, end and 4 * key + end)
            for key in range(N_ROWS // 4)
            for run, start, end, weight in [(1, 0, 2, 2), (2, 2, 3, 1), (3, 3, None, 1)]
        ]
    )
    assert count_shuffled_rows(runs) < N_ROWS * 1.25


def test_preview_sort_memory_does_not_grow_with_group_size(spark):
    def measure_sort_memory(n_rows: int) -> int:
        df = spark.range(n_rows, numPartitions=1).selectExpr(
            "nullif(id % 3, 0) AS key", "id"
        )
        preview_df = ranking.preview(df, 2, ["key"])
        assert as_multiset(preview_df) == as_multiset(
            [(i % 3 or None, i, i // 3 + 1) for i in range(6)]
        )
        nodes = _walk_plan(preview_df._jdf.queryExecution().executedPlan())
        sorts = [node for node in nodes if node.nodeName() == "Sort"]
        return sum(node.metrics().apply("peakMemory").value() for node in sorts)

    assert measure_sort_memory(10 * N_ROWS) == measure_sort_memory(N_ROWS)


@pytest.mark.parametrize("key", ["id % 50", "struct(id % 50 AS part)"])
def test_preview_is_complete_when_group_counts_are_evicted(spark, monkeypatch, key):
    monkeypatch.setattr(ranking, "MAX_COUNTED_GROUPS", 10)
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(f"{key} AS key", "id")
    preview_df = ranking.preview(df, 3, ["key"]).selectExpr("id % 50", "row_no")
    assert as_multiset(preview_df) == as_multiset(
        [(group, row_no) for group in range(50) for row_no in (1, 2, 3)]
    )


@pytest.fixture
def one_year_revised(inputs) -> str:
    """Create many long series, each with one update that lowers or retracts an observation."""
    series_ids = [f"S{i}" for i in range(N_ROWS // 200)]
    return inputs.add(
        observations=[
            observation(series_id, year, f"M{month:02}", year)
            for series_id in series_ids
            for year in range(2000, 2020)
            for month in range(1, 11)
        ],
        observation_updates=[
            update(series_id, 2019 - i % 2, "M01", i % 3 or "-", released=1)
            for i, series_id in enumerate(series_ids)
        ],
    )


@pytest.fixture
def shuffled_by_writes(monkeypatch) -> list[int]:
    counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        counts.append(count_shuffled_rows(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return counts


def test_refresh_does_not_shuffle_observations_of_unrevised_years(
    spark, one_year_revised, keys_are_many, shuffled_by_writes
):
    changes = revisions.best_year_changes(spark, one_year_revised)
    assert sum(shuffled_by_writes) < 2 * N_ROWS
    assert_matches_spec(changes, "best_year_changes", one_year_revised)


def test_stream_shuffles_stored_observations_only_at_startup(
    spark, one_year_revised, keys_are_many, shuffled_by_writes, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 3000)
    report = stream_best_year(spark, one_year_revised, batches=2)
    assert sum(shuffled_by_writes) < 2 * N_ROWS
    assert_matches_spec(report, "stream_best_year", one_year_revised)


@pytest.fixture
def scanned_by_writes(monkeypatch) -> list[str]:
    """Record the first root path of every Parquet scan in each write's physical plan."""
    paths = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        nodes = _walk_plan(writer._df._jdf.queryExecution().sparkPlan())
        scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
        paths.extend(
            scan.relation().location().rootPaths().head().toString() for scan in scans
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return paths


def test_micro_batch_scans_yearly_sums_once_and_writes_each_changed_sum_once(
    spark, one_year_revised, target, keys_are_many, scanned_by_writes
):
    report = stream_best_year(spark, one_year_revised, target=target)
    # Expect one scan for the initial report and one for the single micro-batch.
    assert sum("/yearly_sums/" in path for path in scanned_by_writes) == 2
    latest_commit = tables.Table(spark, f"{target}/yearly_sums").commits()[-1]
    assert spark.read.parquet(latest_commit.path).count() == N_ROWS // 200
    assert_matches_spec(report, "stream_best_year", one_year_revised)


def test_merge_scans_table_once_across_all_batches(spark, inputs, scanned_by_writes):
    inputs.add(
        observations=[observation(series_id, 2020, "Q01", 1) for series_id in "ABC"],
        observation_updates=[
            update("B", 2020, "Q01", i, released=i) for i in range(1, 7)
        ],
    )
    merged = revisions.merge_updates(spark, inputs.dir, batches=3)
    assert (
        sum("/merged_observations/00000001-" in path for path in scanned_by_writes) == 1
    )
    assert_matches_spec(merged, "merge_updates", inputs.dir)


def test_refresh_checks_size_of_year_and_series_key_sets_once_each(
    spark, inputs, monkeypatch
):
    inputs.add(
        observations=[observation(series_id, 2020, "Q01", 1) for series_id in "AB"],
        observation_updates=[update("B", 2020, "Q01", 2, released=1)],
    )
    checked_key_columns = []

    def is_small_spy(keys: DataFrame) -> Column:
        checked_key_columns.append(keys.columns)
        return scratch.is_small(keys)

    monkeypatch.setattr(joins, "is_small", is_small_spy)
    changes = revisions.best_year_changes(spark, inputs.dir)
    assert sorted(checked_key_columns) == [["series_id"], ["series_id", "year"]]
    assert_matches_spec(changes, "best_year_changes", inputs.dir)
