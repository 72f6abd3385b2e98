"""Test cluster-scale query plans locally by lowering Spark's size thresholds."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.jobs import JOBS
from statmill.operators import graphs, sequences
from statmill.operators.joins import filter_by_keys
from statmill.plans.mirror.sync import read_source
from statmill.storage import scratch, tables
from tests.builders import download, observation, page, catalog_entry, snapshot
from tests.comparison import assert_matches_spec


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.fixture
def everything_is_large(sql_settings, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_best_year_prunes_columns_and_aggregates_before_shuffle(spark, small_dir):
    plan = get_final_plan(JOBS["best_year_per_series"](spark, small_dir))
    assert "ReadSchema: struct<series_id:string,year:string,value:string>" in plan
    assert "partial_sum" in plan


def test_series_report_pushes_down_series_and_snapshot_filters(spark, small_dir):
    plan = get_final_plan(JOBS["series_population_report"](spark, small_dir))
    assert "StringContains(series_id,PRS30006032)" in plan
    assert "EqualTo(object_key," in plan


@pytest.mark.parametrize(
    "name",
    [
        "change_summary",
        "mirror_audit",
        "duplicate_files",
        "fetch_outcomes",
        "daily_transfer_summary",
    ],
)
def test_contents_are_hashed_before_any_shuffle(
    spark, small_dir, everything_is_large, name
):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_final_plan(JOBS[name](spark, small_dir))
    )
    assert exchange_inputs and not any(
        "content#" in columns for columns in exchange_inputs
    )


def test_read_source_excludes_old_downloads_despite_stale_directory(spark, inputs):
    inputs.add(
        listing_pages=[
            page(2, ["a.txt"], "stale/"),
            *(page(n, ["a.txt"]) for n in (1, 3, 4, 7)),
        ],
        downloads=[download(n, n, "a.txt", b"x") for n in (1, 2, 3, 4, 7)],
    )
    entries, downloads = read_source(spark, inputs.dir, [".txt"])
    assert sorted(row.page_id for row in downloads.collect()) == [2, 7]
    assert "GreaterThanOrEqual(page_id,2)" in get_final_plan(downloads)
    assert "html" not in get_final_plan(entries)


def test_single_key_filter_is_pushed_down_to_table_scan(spark, target):
    table = (
        tables.KeyedTable(spark, target, ["id"])
        .replace(spark.range(100))
        .upsert(spark.range(3))
    )
    plan = get_final_plan(filter_by_keys(table.read(), spark.range(42, 43)))
    assert "GreaterThanOrEqual(id,42), LessThanOrEqual(id,42)" in plan


def test_sparse_key_filter_uses_data_skipping_on_sorted_table(
    spark, target, sql_settings
):
    sql_settings({"spark.sql.adaptive.enabled": "false"})
    unsorted_df = spark.range(8000).selectExpr("id * 7919 % 8000 AS id")
    table = tables.Table(spark, target, sorted_by=["id"]).replace(unsorted_df)
    filtered_df = filter_by_keys(table.read(), spark.range(100, 8000, 7800))
    assert sorted(row.id for row in filtered_df.collect()) == [100, 7900]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 3000


def test_hot_key_is_salted_without_adaptive_execution(
    spark, everything_is_large, sql_settings
):
    sql_settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    filtered_df = filter_by_keys(df, spark.range(6000).toDF("key"))
    partition_sizes = [
        size
        for _, size in filtered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 7000 and max(partition_sizes) < 1500


def test_transfer_summary_scans_downloads_once(spark, small_dir, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_dfs.append(df)
        return scratch.materialize(df)

    monkeypatch.setattr(sequences, "materialize", materialize_spy)
    result = JOBS["daily_transfer_summary"](spark, small_dir)
    plans = (
        df._jdf.queryExecution().sparkPlan().toString()
        for df in (*materialized_dfs, result)
    )
    assert "".join(plans).count("downloads.parquet") == 1


@pytest.mark.parametrize(
    "name", ["preview_observations", "observations_as_of", "feed_range_stats"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_final_plan(JOBS[name](spark, small_dir))
    )


def test_hot_series_uses_skew_join_when_catalog_is_too_large_to_broadcast(
    spark, inputs, everything_is_large
):
    for part in range(4):
        ids = ["hot" if i % 3 == 0 else f"S{i % 90}" for i in range(3000)]
        inputs.add(
            observations=[
                observation(s, 2018, "Q01", i / 7 + part) for i, s in enumerate(ids)
            ]
        )
    inputs.add(
        series_catalog=[catalog_entry("hot")], snapshot_files=[snapshot("s", {2018: 7})]
    )

    enriched = JOBS["enrich_with_population"](spark, inputs.dir)
    assert "SortMergeJoin(skew=true)" in get_final_plan(enriched)
    assert dict(enriched.groupBy("population").count().collect()) == {
        7: 4000,
        None: 8000,
    }


def test_large_star_uses_skew_join_for_high_degree_node(spark, everything_is_large):
    edges = spark.range(2, 9000).selectExpr(
        "id AS high", "if(id % 3 = 0, 1, id - 1) AS low"
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(graphs._large_star(edges))


def test_keys_are_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" in get_final_plan(
        filter_by_keys(spark.range(500), spark.range(10))
    )
    assert "Broadcast" not in get_final_plan(
        filter_by_keys(spark.range(500), spark.range(100))
    )


@pytest.mark.parametrize(
    "name", ["sync_resume_after_stop", "merge_updates", "conflicting_keys"]
)
def test_results_match_spec_without_broadcast_joins(
    spark, small_dir, everything_is_large, name
):
    assert_matches_spec(JOBS[name](spark, small_dir), name, small_dir)
