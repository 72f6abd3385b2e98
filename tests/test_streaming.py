"""Test streaming jobs for crash recovery and late, duplicate and out-of-order rows."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from statmill.jobs import JOBS
from statmill.sources.inputs import SCHEMAS, input_path
from statmill.storage.tables import KeyedTable, Table
from statmill.streaming.downloads import stream_missed_downloads
from statmill.streaming.indicators import (
    stream_current_figures,
    stream_ingest_responses,
)
from statmill.streaming.observations import stream_best_year
from statmill.streaming.reports import reports_on_arrival
from statmill.streaming.runner import DEFAULT_BATCHES, StreamRunner
from tests.builders import (
    as_multiset,
    download,
    observation,
    message,
    page,
    response,
    snapshot,
    update,
)
from tests.comparison import assert_matches_spec

MINUTE = 1 / 1440

# Job name -> (streaming input tables, last output table written).
STREAMS = {
    "reports_on_arrival": (["queue_messages"], "series_reports"),
    "stream_ingest_responses": (["api_responses"], "rejected_responses"),
    "stream_current_figures": (["snapshot_files"], "feed_figures"),
    "stream_latest_values": (["observation_updates"], "latest_values"),
    "stream_best_year": (["observation_updates"], "best_years"),
    "stream_file_changes": (["downloads"], "file_states"),
    "stream_fetch_health": (["downloads"], "fetch_health"),
    "stream_missed_downloads": (["listing_pages", "downloads"], "alerts"),
}
TABLES_WITH_UNIQUE_ROWS = ("snapshot_files", "listing_pages")


@pytest.mark.parametrize("name", STREAMS)
def test_crash_and_late_data_cause_no_loss_or_duplicates(
    spark, small_dir, inputs, target, fail_write, name
):
    streaming_tables, last_table = STREAMS[name]
    late_rows = {}
    for table in SCHEMAS:
        rows = [
            tuple(row.values())
            for row in pq.read_table(input_path(small_dir, table)).to_pylist()
        ]
        if table in streaming_tables:
            rows += [] if table in TABLES_WITH_UNIQUE_ROWS else rows[::5]
            np.random.default_rng(8).shuffle(rows)
            inputs.add(**{table: rows[0::3]})
            rows, late_rows[table] = rows[1::3], rows[2::3]
        inputs.add(**{table: rows})

    fail_write(last_table, nth=2)
    with pytest.raises(StreamingQueryException, match="killed"):
        JOBS[name](spark, inputs.dir, target=target)
    assert_matches_spec(
        JOBS[name](spark, inputs.add(**late_rows), target=target), name, small_dir
    )


@pytest.mark.parametrize("name", ["stream_fetch_health", "stream_ingest_responses"])
def test_batch_replay_after_crash_before_checkpoint_commit_is_idempotent(
    spark, small_dir, target, monkeypatch, name
):
    original_run = StreamRunner._run

    def run_with_failure(runner, stream, mode, process_batch):
        def process_batch_then_fail(batch_df, label):
            process_batch(batch_df, label)
            raise RuntimeError("killed for the test")

        original_run(runner, stream, mode, process_batch_then_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(StreamRunner, "_run", run_with_failure)
        JOBS[name](spark, small_dir, target=target)
    assert_matches_spec(JOBS[name](spark, small_dir, target=target), name, small_dir)
    assert (
        len(list(Path(target, "checkpoint", "commits").glob("[0-9]*")))
        == DEFAULT_BATCHES
    )


@pytest.mark.parametrize("asked, expected", [(None, 11), (3, 3)])
def test_state_store_uses_requested_partition_count(
    spark, inputs, target, sql_settings, asked, expected
):
    sql_settings({"spark.sql.shuffle.partitions": "11"})
    inputs.add(snapshot_files=[snapshot("a", "[]")])
    stream_current_figures(spark, inputs.dir, target=target, state_partitions=asked)
    assert (
        len(list(Path(target, "checkpoint", "state", "0").glob("[0-9]*"))) == expected
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "11"


def test_stream_reads_rows_appended_to_single_file_table(
    spark, inputs, target, tmp_path
):
    for at in (1, 2):
        inputs.add(snapshot_files=[snapshot(f"s{at}", {2018: at}, at=at)])
        rows = pq.read_table(input_path(inputs.dir, "snapshot_files"))
        pq.write_table(rows, input_path(str(tmp_path), "snapshot_files"))
        figures_df = stream_current_figures(spark, str(tmp_path), target=target)
        assert as_multiset(figures_df.select("value")) == as_multiset([(at,)])
    assert Table(spark, f"{target}/deliveries/snapshot_files").read().count() == 2


def test_ingested_snapshot_is_reported_after_restart(spark, inputs, target, fail_write):
    inputs.add(
        observations=[observation("PRS30006032", 2018, "Q01", 1.5)],
        api_responses=[response(1, {2018: 7})],
    )
    fail_write("handled_responses")
    with pytest.raises(RuntimeError, match="killed"):
        JOBS["ingest_and_report"](spark, inputs.dir, target=target)
    inputs.add(
        api_responses=[
            response(2, {2018: 8}, at=1),
            response(3, {2018: 9}, country="XAB"),
        ]
    )
    reports_df = JOBS["ingest_and_report"](spark, inputs.dir, target=target)
    assert as_multiset(
        reports_df.selectExpr("report", "coalesce(population, mean_population, value)")
    ) == as_multiset(
        [("series", 7), ("series", 8), ("stats", 7), ("stats", 8), ("best_year", 1.5)]
        + [("announced", None)] * 3
    )


def test_rejected_response_is_quarantined_once(spark, inputs, target):
    for _ in range(2):
        inputs.add(api_responses=[response(1, {2018: 1}, status=503)])
    assert stream_ingest_responses(spark, inputs.dir, target=target).isEmpty()
    rejected_df = Table(spark, f"{target}/rejected_responses").read()
    assert as_multiset(rejected_df.select("response_id", "verdict")) == as_multiset(
        [(1, "request_failed")]
    )


def test_empty_snapshot_clears_feed_despite_late_older_snapshot(spark, inputs):
    for snapshot_row in [
        snapshot("a", {2013: 1}, at=1),
        snapshot("c", "[]", at=3),
        snapshot("b", {2014: 2}, at=2),
    ]:
        inputs.add(snapshot_files=[snapshot_row])
    assert stream_current_figures(spark, inputs.dir).isEmpty()


def test_revision_can_change_best_year_or_remove_series(spark, inputs):
    inputs.add(
        observations=[
            observation("A", 2019, "Q01", 4),
            observation("A", 2020, "Q01", 5),
            observation("B", 2020, "Q01", 5),
        ],
        observation_updates=[
            update("A", 2020, "Q01", 3, released=1),
            update("B", 2020, "Q01", "-", 1),
        ],
    )
    assert as_multiset(stream_best_year(spark, inputs.dir)) == as_multiset(
        [("A", 2019, 4.0)]
    )


def test_withdrawal_persists_after_restart_and_compaction(
    spark, inputs, target, fail_write
):
    # The rows with a null key or value are synthetic edge cases.
    inputs.add(
        observations=[
            *(
                observation(series_id, 2020, "Q01", 5)
                for series_id in ("A", "B", "B", None)
            ),
            observation("C", 2020, "Q01", None),
        ],
        observation_updates=[
            *(
                update(series_id, 2020, "Q01", "-", 1)
                for series_id in ("A", "A", "D", None)
            ),
            update("B", 2021, "Q01", None, 1),
            update("B", None, "Q01", 9, 1),
        ],
    )
    fail_write("best_years", nth=2)
    with pytest.raises(StreamingQueryException, match="killed"):
        stream_best_year(spark, inputs.dir, target=target)
    sums_table = KeyedTable(
        spark, f"{target}/yearly_sums", ["series_id", "year"]
    ).compact()

    report_df = stream_best_year(spark, inputs.dir, target=target)
    assert (
        as_multiset(report_df)
        == as_multiset(sums_table.read())
        == as_multiset([("B", 2020, 5.0)])
    )


def test_only_download_within_time_window_clears_alert(spark, inputs, target):
    delays = {
        "early.txt": -1,
        "at once.txt": 0,
        "just in time.txt": 15,
        "late.txt": 15.001,
    }
    inputs.add(listing_pages=[page(1, list(delays), at=0)], downloads=[])
    assert stream_missed_downloads(spark, inputs.dir, target=target).count() == 4

    inputs.add(
        downloads=[
            download(i, 1, name, b"x", at=delays[name] * MINUTE)
            for i, name in enumerate(delays)
        ]
    )
    alerts_df = stream_missed_downloads(spark, inputs.dir, target=target)
    assert as_multiset(alerts_df.select("name")) == as_multiset(
        [("early.txt",), ("late.txt",)]
    )


def test_announced_snapshots_are_reported_once_or_quarantined(spark, inputs, target):
    inputs.add(
        observations=[observation("PRS30006032", 2018, "Q01", 1.5)],
        snapshot_files=[
            snapshot("a", {2018: 7}),
            snapshot("empty", "[]"),
            snapshot("quiet", {2018: 1}),
        ],
        queue_messages=[
            message(1, "a"),
            message(2, "empty"),
            message(3, "quiet", "test"),
            message(4, "b"),
        ],
    )
    reports_on_arrival(spark, inputs.dir, target=target)
    inputs.add(
        snapshot_files=[snapshot("b", {2017: 9})],
        queue_messages=[message(5, "a"), message(2, "empty", at=9)],
    )
    reports_df = reports_on_arrival(spark, inputs.dir, target=target)

    actual_df = reports_df.select("object_key", "population", "mean_population")
    assert as_multiset(actual_df) == as_multiset([("a", 7, 7.0), ("b", None, 9.0)])
    assert as_multiset(
        Table(spark, f"{target}/snapshots_without_records").read()
    ) == as_multiset([("empty", "[]")])
    assert as_multiset(Table(spark, f"{target}/best_years").read()) == as_multiset(
        [("PRS30006032", 2018, 1.5)]
    )
    assert len(Table(spark, f"{target}/best_years").commits()) == 1
