"""Streaming jobs for API responses and snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.sources.responses import (
    VALID_RESPONSE_FILTER,
    REJECTED_SCHEMA,
    check_responses,
    flatten_responses,
    rejected_responses,
)
from statmill.sources.snapshots import FEED_KEY, SNAPSHOT_ORDER, with_figures
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import KeyedTable, LogTable
from statmill.streaming.runner import DEFAULT_BATCHES, StreamRunner, deduplicate_stream

RECORD_SCHEMA = """
    response_id bigint, position int, indicator string, country_code string,
    requested_at timestamp_ntz, year int, value bigint, country string
"""
FEED_SCHEMA = (
    "indicator string, country_code string, object_key string, figures map<int, bigint>"
)


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append records from incoming API responses to a table, exactly once per response.

    Invalid responses are written to a quarantine table with their verdict.
    """
    target = target or new_scratch_path(spark, "response-stream")
    runner = StreamRunner(spark, data_dir, target, batches, state_partitions)
    records_table = LogTable(spark, f"{target}/records", RECORD_SCHEMA)
    quarantine_table = LogTable(spark, f"{target}/rejected_responses", REJECTED_SCHEMA)

    def write_batch(batch: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            lambda: records_table.append(flatten_responses(batch), label),
            lambda: quarantine_table.append(rejected_responses(batch), label),
        )

    checked_responses = check_responses(runner.read("api_responses"))
    pruned_responses = checked_responses.withColumn(
        "body", F.when(~F.expr(VALID_RESPONSE_FILTER), F.col("body"))
    )
    runner.drain(
        deduplicate_stream(
            pruned_responses.drop("n_records", "expected_pages"), "response_id"
        ),
        write_batch,
    )
    return records_table.read()


def stream_current_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain each feed's current figures as snapshots arrive, in any order.

    The streaming state holds the latest snapshot of each feed. The output table has one row per
    feed, so a newer snapshot replaces all of that feed's figures.
    """
    target = target or new_scratch_path(spark, "snapshot-stream")
    runner = StreamRunner(spark, data_dir, target, batches, state_partitions)
    figures_table = KeyedTable(spark, f"{target}/feed_figures", FEED_KEY, FEED_SCHEMA)
    latest_snapshots = (
        runner.read("snapshot_files")
        .groupBy(*FEED_KEY)
        .agg(F.max(F.struct(*SNAPSHOT_ORDER, "body")).alias("newest"))
        .select(*FEED_KEY, "newest.*")
    )
    current_figures = runner.drain_into(with_figures(latest_snapshots), figures_table)
    return current_figures.select(
        *FEED_KEY, F.explode("figures").alias("year", "value"), "object_key"
    )
