"""Test audit and summary jobs against hand-computed results covering every status and tie."""

import pytest

from statmill.jobs import JOBS
from tests.builders import (
    as_multiset,
    data_file,
    day,
    download,
    observation,
    md5,
    message,
    page,
    catalog_entry,
    response,
    response_body,
    series_observations,
    snapshot,
    stored_object,
    update,
)

OLDER_FILE = data_file(
    ("S", 2013, "Q01", 1), ("S", 2013, "Q02", 2), ("S", 2013, "Q03", 3)
)
NEWER_FILE = data_file(
    ("S", 2013, "Q01", "+1.0"), ("S", 2013, "Q02", "-"), ("S", 2013, "Q04", 4)
)


@pytest.fixture
def rows_of(spark, inputs):
    return lambda job, **tables: as_multiset(JOBS[job](spark, inputs.add(**tables)))


def test_file_is_unchanged_only_if_size_and_date_match(rows_of):
    body = """{"files": {"same.txt": {"size": "3", "last_modified": "5/8/2025 8:30 AM"},
                         "grown.txt": {"size": "2", "last_modified": "5/8/2025 8:30 AM"},
                         "undated.txt": {"size": "3"}}}"""
    reasons = {
        "same.txt": "same",
        "grown.txt": "changed",
        "undated.txt": "changed",
        "n.txt": "new",
    }
    actual = rows_of(
        "plan_downloads",
        listing_pages=[page(1, list(reasons))],
        sync_states=[("d/", day(0), body)],
    )
    assert actual == as_multiset(
        [("d/", name, 3, reason) for name, reason in reasons.items()]
    )


def test_every_listed_file_has_fetch_outcome(rows_of):
    actual = rows_of(
        "fetch_outcomes",
        listing_pages=[page(1, [f"{name}.txt" for name in "abcde"])],
        downloads=[
            download(1, 1, "b.txt", b"denied", status=403),
            download(2, 1, "c.txt", b""),
            download(3, 1, "d.txt", b"x"),
            *[download(4, 1, "e.txt", b"xyz")] * 2,
            download(5, 1, "e.txt", None, status=None),
        ],
    )
    assert actual == as_multiset(
        [
            (1, "a.txt", 0, "not_tried", None, None),
            (1, "b.txt", 1, "failed", None, None),
            (1, "c.txt", 1, "empty", None, None),
            (1, "d.txt", 1, "size_mismatch", 1, md5(b"x")),
            (1, "e.txt", 2, "fetched", 3, md5(b"xyz")),
        ]
    )


def test_data_file_values_are_compared_numerically(rows_of):
    actual = rows_of(
        "data_file_row_changes",
        store_objects=[
            stored_object("d/a.Current", OLDER_FILE),
            stored_object("d/b.Current", OLDER_FILE),
        ],
        downloads=[
            download(1, 1, "a.Current", NEWER_FILE),
            download(2, 1, "b.Current", b"no header"),
        ],
    )
    changes = [
        ("Q02", "revised", 2, None),
        ("Q03", "removed", 3, None),
        ("Q04", "inserted", None, 4),
    ]
    assert actual == as_multiset(
        [("d/a.Current", "S", 2013, *change) for change in changes]
    )


def test_only_directories_with_current_and_history_files_are_compared(rows_of):
    files = {
        "d/a.Current": NEWER_FILE,
        "d/a.AllData": OLDER_FILE,
        "alone/a.Current": NEWER_FILE,
    }
    actual = rows_of(
        "current_vs_history",
        store_objects=[stored_object(*file) for file in files.items()],
    )
    assert actual == as_multiset([("d/", 1, 1, 1, 1)])


def test_outage_ends_when_page_lists_matching_file(rows_of):
    pages = [
        page(1, [], status=403),
        page(2, ["a.csv"]),
        page(5, ["a.txt"]),
        page(6, [], at=5),
    ]
    assert rows_of("source_outages", listing_pages=pages) == as_multiset(
        [("d/", 1, day(1), 2, 1, day(5)), ("d/", 6, day(5), 1, 0, None)]
    )


def test_reverted_content_creates_new_version(rows_of):
    downloads = [
        download(n, n, "f", content)
        for n, content in enumerate([b"a", b"", b"a", b"b", b"a"])
    ]
    assert rows_of("file_version_history", downloads=downloads * 2) == as_multiset(
        [
            ("d/", "f", 1, md5(b"a"), 1, day(0), day(3), 2),
            ("d/", "f", 2, md5(b"b"), 1, day(3), day(4), 1),
            ("d/", "f", 3, md5(b"a"), 1, day(4), None, 1),
        ]
    )


def test_partial_or_failed_fetch_is_incomplete_unless_retry_succeeds(rows_of):
    responses = [
        response(1, response_body({2017: 1, 2018: 2}, pages=2)),
        response(2, {2018: 1}, at=1, status=500),
        response(3, {2018: 1}, at=2, status=500),
        response(4, {2018: 1}, at=2),
    ]
    assert rows_of("incomplete_fetches", api_responses=responses) == as_multiset(
        [
            ("population", "XAA", day(0), 2, 1, 2),
            ("population", "XAA", day(1), None, 0, 0),
        ]
    )


def test_revisions_skip_empty_snapshots_and_break_ties_by_key(rows_of):
    snapshots = [
        snapshot("a", {2016: 1, 2017: 2, 2018: 3}),
        snapshot("b", "[]"),
        snapshot("c", {2017: 2, 2018: 4, 2019: 5}),
    ]
    changes = [
        (2016, "dropped", 1, None),
        (2018, "restated", 3, 4),
        (2019, "added", None, 5),
    ]
    actual = rows_of("snapshot_revisions", snapshot_files=snapshots)
    assert actual == as_multiset([("c", "a", *change) for change in changes])


def test_duplicate_message_rows_count_as_one_delivery(rows_of):
    actual = rows_of(
        "notification_audit",
        snapshot_files=[snapshot(key, "[]") for key in "abc"],
        queue_messages=[
            *[message(1, "a")] * 2,
            *(message(2, "b", at=at) for at in (2, 1)),
            message(3, "c", "removed"),
            message(4, "d"),
            message(5, None),
        ],
    )
    assert actual == as_multiset(
        [
            ("a", 1, 1, day(0), "once"),
            ("b", 1, 2, day(1), "repeated"),
            ("c", 0, 0, None, "unannounced"),
            ("d", 1, 1, day(0), "no_object"),
        ]
    )


def test_revisions_are_measured_from_first_release(rows_of):
    actual = rows_of(
        "revision_sizes",
        observations=[observation(series, 2020, "Q01", 10) for series in "ABC"],
        observation_updates=[
            update("A", 2020, "Q01", 13, released=2),
            update("A", 2020, "Q01", 99, released=1, received=9),
            update("B", 2020, "Q01", 9, released=1),
            update("C", 2020, "Q01", "-", released=1),
        ],
    )
    assert actual == as_multiset([(2020, "Q01", 3, 2, 1, 2, 3)])


def test_withdrawal_creates_version_but_unchanged_value_does_not(rows_of):
    actual = rows_of(
        "revision_history",
        observations=[observation("A", 2020, "Q01", 1)],
        observation_updates=[
            update("A", 2020, "Q01", v, n) for n, v in enumerate([1, "-", 1], 1)
        ],
    )
    versions = [(1, 1, day(0), day(2)), (2, None, day(2), day(3)), (3, 1, day(3), None)]
    assert actual == as_multiset([("A", 2020, "Q01", *version) for version in versions])


def test_outliers_exceed_threshold_and_exclude_flat_or_short_series(rows_of):
    rows = series_observations("S", 2000, [4, 9, 9, 10, 10, 10, 11, 11, 17])
    rows += series_observations("flat", 2000, [1] * 8 + [50]) + series_observations(
        "short", 2000, [1, 2, 90]
    )
    assert rows_of("value_outliers", observations=rows) == as_multiset(
        [("S", 2002, "Q01", 17, 10, 1)]
    )


def test_numerically_equal_values_do_not_conflict(rows_of):
    rows = [
        observation("A", 2020, "Q01", "1.50"),
        observation("A ", 2020, "Q01", "+1.5", file_name="g"),
    ]
    rows += [observation("B", 2020, "Q01", value) for value in (1, 2, "-")] + [
        observation("C", 2020, "Q01", 1)
    ]
    assert rows_of("conflicting_keys", observations=rows) == as_multiset(
        [
            ("A", 2020, "Q01", 2, 2, 1, 1.5, 1.5, False),
            ("B", 2020, "Q01", 3, 1, 2, 1, 2, True),
        ]
    )


def test_annual_average_check_allows_rounding_within_tolerance(rows_of):
    rows = series_observations("S", 2000, [1, 2, 3, 4] * 2 + [1, 2, 3])
    rows += [
        observation("S", year, "Q05", mean)
        for year, mean in [(2000, 2.55), (2001, 2.4), (2002, 9)]
    ]
    assert rows_of("annual_average_check", observations=rows) == as_multiset(
        [("S", 2001, 2.4, 2.5, -0.1)]
    )


def test_catalog_is_reconciled_with_observations(rows_of):
    def make_catalog_row(series_id: str, end_year: int | None) -> tuple:
        return *catalog_entry(series_id)[:7], 2000, end_year, None, None

    actual = rows_of(
        "catalog_coverage",
        observations=[
            observation(series, year, "Q01", 1)
            for series in "ABD"
            for year in (13, 2000, 2001)
        ],
        series_catalog=[
            make_catalog_row("A", 2001),
            make_catalog_row("B", None),
            make_catalog_row("C", 2001),
        ],
    )
    assert actual == as_multiset(
        [
            ("A", 2, 2000, 2001, "ok"),
            ("B", 2, 2000, 2001, "span_differs"),
            ("C", 0, None, None, "no_data"),
            ("D", 2, 2000, 2001, "unlisted"),
        ]
    )


def test_sector_rankings_summaries_and_rollups(rows_of):
    leaders = rows_of(
        "sector_leaders",
        observations=[
            *series_observations("A", 2000, [1, 2]),
            observation("B", 2000, "Q01", 3),
        ],
        series_catalog=[catalog_entry("A"), catalog_entry("B")],
        code_lists=[("1", "sector", "Leaf", "0"), ("0", "sector", "Loop", "1")],
    )
    assert leaders == as_multiset(
        [
            ("1", "3", rank, series_id, 2000, 3, "Leaf", None)
            for rank, series_id in [(1, "A"), (2, "B")]
        ]
    )
    levels = [("measure", "1", "41"), ("sector", "1", None), ("all", None, None)]
    assert rows_of("sector_measure_summary") == as_multiset(
        [("3", 2000, *level, 2, 3, 2, 1) for level in levels]
    )
    assert rows_of("sector_tree_stats") == as_multiset(
        [("1", 2000, "Leaf", 2, 3, 2), ("0", 2000, "Loop", 2, 3, 2)]
    )
