import json

from statmill.plans.indicators.figures import (
    backfill_requests,
    indicator_growth,
    upsert_indicator_values,
)
from statmill.plans.indicators.history import (
    compact_snapshots,
    latest_snapshot_per_feed,
)
from statmill.plans.indicators.ingest import SnapshotStore, ingest_snapshots
from statmill.storage.tables import Table
from tests.builders import as_multiset, day, get_file_mtimes, response, snapshot

SNAPSHOT_KEY = "population_data/XAA/population_data_20250401_000000.json"
HALF_A_SECOND = 0.5 / 86400


def test_ingest_creates_one_snapshot_per_fetch_and_is_idempotent(spark, inputs, target):
    responses = [
        response(1, {2018: 1}),
        response(2, {2018: 2, 2017: None}),
        response(3, "cut off for the test"),
        response(4, {2016: 4}, page_no=2, at=HALF_A_SECOND),
        response(5, {}, at=1),
    ]
    records = ingest_snapshots(
        spark, inputs.add(api_responses=responses * 2), target=target
    )
    expected = as_multiset(
        [(SNAPSHOT_KEY, 2018, 2), (SNAPSHOT_KEY, 2017, None), (SNAPSHOT_KEY, 2016, 4)]
    )
    assert as_multiset(records.drop("country")) == expected
    rejected = SnapshotStore(spark, target).rejected.read()
    assert as_multiset(rejected.select("response_id", "verdict")) == as_multiset(
        [(3, "not_json"), (5, "empty")]
    )

    mtimes_before = get_file_mtimes(target)
    assert (
        as_multiset(ingest_snapshots(spark, inputs.dir, target=target).drop("country"))
        == expected
    )
    assert get_file_mtimes(target) == mtimes_before


def test_since_filters_out_earlier_requests(spark, inputs):
    inputs.add(
        api_responses=[response(1, {2018: 1}, at=0), response(2, {2018: 2}, at=1)]
    )
    assert as_multiset(
        ingest_snapshots(spark, inputs.dir, since=day(1)).select("value")
    ) == as_multiset([(2,)])


def test_late_arriving_retry_replaces_only_its_page(spark, inputs, target):
    first_batch = [response(1, {2018: 1}), response(2, {2017: None}, page_no=2)]
    ingest_snapshots(spark, inputs.add(api_responses=first_batch), target=target)
    ingest_snapshots(
        spark, inputs.add(api_responses=[response(3, {2018: 3})]), target=target
    )

    (document,) = SnapshotStore(spark, target).documents().collect()
    assert json.loads(document.body) == [
        {"year": 2018, "value": 3, "country": "Exampleland"},
        {"year": 2017, "value": None, "country": "Exampleland"},
    ]


def test_latest_snapshot_considers_ingested_and_existing_snapshots(
    spark, inputs, target
):
    inputs.add(
        snapshot_files=[
            snapshot("old", {2018: 1}, at=-1),
            snapshot(SNAPSHOT_KEY, "[]", at=5),
        ],
        api_responses=[response(1, {2018: 2}), response(2, {2017: 3}, page_no=2)],
    )
    ingest_snapshots(spark, inputs.dir, target=target)
    (feed,) = latest_snapshot_per_feed(spark, inputs.dir, ingested=target).collect()
    assert (feed.object_key, feed.n_records, feed.n_snapshots) == (SNAPSHOT_KEY, 2, 2)


def test_upsert_keeps_latest_response_across_reruns_and_late_data(
    spark, inputs, target
):
    inputs.add(
        snapshot_files=[snapshot("s", {2013: 10, 2014: 20, 2015: 30})],
        api_responses=[response(2, {2013: 9, 2014: None, 2015: 30, 2016: 40}, at=2)],
    )
    expected = as_multiset(
        [
            (2013, 9, "updated"),
            (2014, 20, "kept"),
            (2015, 30, "kept"),
            (2016, 40, "inserted"),
        ]
    )
    for _ in range(2):
        upserted = upsert_indicator_values(spark, inputs.dir, target=target)
        assert as_multiset(upserted.select("year", "value", "action")) == expected
        inputs.add(api_responses=[response(3, {2013: 99}, at=1)])


def test_compaction_deduplicates_only_consecutive_snapshots(spark, inputs, target):
    bodies = ["[]", "[]", "[ ]", "[]"]
    inputs.add(
        snapshot_files=[snapshot(f"k{i}", body, at=i) for i, body in enumerate(bodies)]
    )
    compact_snapshots(spark, inputs.dir, target=target)
    history = Table(spark, f"{target}/snapshot_history").read()
    assert as_multiset(
        history.select("object_key", "n_snapshots", "body")
    ) == as_multiset([("k0", 2, "[]"), ("k2", 1, "[ ]"), ("k3", 1, "[]")])


def test_backfill_treats_null_as_missing_but_not_zero(spark, inputs):
    inputs.add(snapshot_files=[snapshot("s", {2001: 0, 2002: None, 2004: 5})])
    requests = backfill_requests(spark, inputs.dir, start_year=2000, end_year=2004)
    assert as_multiset(requests.select("start_year", "end_year")) == as_multiset(
        [(2000, 2000), (2002, 2003)]
    )


def test_growth_and_share_handle_zeros_missing_years_and_overflow(spark, inputs):
    max_long = 2**63 - 1
    values = {2013: 0, 2014: 4, 2015: 5, 2017: max_long}
    inputs.add(
        snapshot_files=[
            snapshot("a", values),
            snapshot("b", {2017: max_long}, country="XAB"),
        ]
    )
    growth = indicator_growth(spark, inputs.dir).filter("country_code = 'XAA'")
    assert as_multiset(
        growth.select("year", "growth_pct", "share", "country_rank")
    ) == as_multiset(
        [
            (2013, None, None, 1),
            (2014, None, 1.0, 1),
            (2015, 25.0, 1.0, 1),
            (2017, None, 0.5, 1),
        ]
    )
