"""Tests for parsing the formats stored in the input tables. All malformed inputs are synthetic."""

import json
from datetime import datetime

from statmill.plans.indicators.history import load_snapshot_records
from statmill.plans.indicators.ingest import validate_responses
from statmill.plans.mirror.contents import load_data_files, normalize_headers
from statmill.plans.mirror.manifests import load_manifests
from statmill.plans.mirror.transfers import parse_listings
from statmill.sources.inputs import read_input
from statmill.sources.responses import check_responses, flatten_responses
from statmill.sources.snapshots import get_current_figures
from statmill.storage.tables import Table
from tests.builders import (
    as_multiset,
    day,
    listing_html,
    response,
    snapshot,
    stored_object,
)

MORNING = datetime(2025, 5, 8, 8, 30)
RECORD = '{"date": "2018", "value": 1, "country": {"value": "X"}}'


def test_parses_each_listing_entry_from_its_own_line(spark, inputs):
    html = """<a href="/before.txt">before.txt</a><PRE class="x">
        <A HREF="/">[To Parent Directory]</A><br><br>
        5/8/2025  8:30 AM   102 <A HREF="/a.txt">a.txt</A><BR>
        5/8/2025  8:30 AM  &lt;dir&gt; <a href="/sub">sub</a><br/>
        5/8/2025  8:30 AM  <a class="f" href='/no%20size.txt'>no size.txt</a><br>
        2/30/2025 8:30 AM 7 <a href=/unreal.TXT>unreal.TXT</a><br>
        1/1/2020 1:00 PM 5 stray text<br>
        8 <a href="/n&amp;e.txt">n &amp; é.txt</a><br>
        1/1/2020 1:00 PM 1 <a href="/first">twice.txt</a><br>
        5/8/2025 8:30 AM 9999999999 <a href="/last">twice.txt</a><br>
        <a href="/bare">bare.Current</a><a name="anchor">anchor.txt</a>
        </PRE><pre><a href="/second.txt">second.txt</a></pre>"""
    entries = parse_listings(
        spark, inputs.add(listing_pages=[(1, "d/", day(0), 200, html)])
    )
    assert as_multiset(entries.drop("page_id", "directory")) == as_multiset(
        [
            ("a.txt", "/a.txt", 102, MORNING, True),
            ("sub", "/sub", None, MORNING, False),
            ("no size.txt", "/no%20size.txt", None, MORNING, True),
            ("unreal.TXT", "/unreal.TXT", 7, None, False),
            ("n & é.txt", "/n&amp;e.txt", 8, None, True),
            ("twice.txt", "/last", 9999999999, MORNING, True),
            ("bare.Current", "/bare", None, None, True),
        ]
    )


def test_failed_or_malformed_listing_pages_yield_no_entries(spark, inputs):
    html = listing_html(["a.txt"])
    responses = [
        (403, html),
        (None, html),
        (200, None),
        (200, html[:-14]),
        (200, html[11:]),
    ]
    pages = [(i, "d/", day(0), *resp) for i, resp in enumerate(responses)]
    assert parse_listings(spark, inputs.add(listing_pages=pages)).isEmpty()


def test_parses_large_listing_page_completely(spark, inputs):
    html = listing_html([f"{i}.txt" for i in range(30_000)] + ["x" * 100_000])
    inputs.add(listing_pages=[(1, "d/", day(0), 200, html)])
    assert parse_listings(spark, inputs.dir).count() == 30_001


def test_keeps_manifest_entries_with_invalid_fields(spark, inputs, target):
    body = """{"files": {
        "a": {"hash": "first"}, "m\\u00e9": {"hash": null, "size": "1.0", "last_modified": "soon"},
        "null": null, "text": "x",
        "a": {"hash": "H", "size": 12, "last_modified": "5/8/2025 8:30 AM"}}}"""
    malformed_bodies = [
        body[:-1],
        body + "}",
        '{"files": []}',
        '{"files": "{}"}',
        "[" + body + "]",
        "{}",
        "",
    ]
    states = [(f"bad{i}/", day(0), text) for i, text in enumerate(malformed_bodies)]
    states += [("d/", day(0), body), ("empty/", day(0), '{"files": {}}')]

    entries = load_manifests(spark, inputs.add(sync_states=states), target=target)
    null_rows = [("d/", name, None, None, None) for name in ("mé", "null", "text")]
    assert as_multiset(entries) == as_multiset(
        [("d/", "a", "H", 12, MORNING), *null_rows]
    )
    assert as_multiset(
        Table(spark, f"{target}/unreadable_manifests").read()
    ) == as_multiset(states[:-2])


def test_parses_each_data_file_using_its_own_header(spark, inputs, target):
    header = b"series_id \tyear\tperiod\t value"
    files = {
        "plain.Current": header
        + b"\tfootnote_codes\nS \t2013\tQ01\t 1.5\t  \n\nshort\t13x\n \n",
        "mixed.AllData": (
            b'\xef\xbb\xbfvalue\tx\tperiod\tyear\tseries_id\r\n-\t\t\t2014\t"T\xff\r\n'
        ),
        "ignored.current": header + b"\nS\t2013\tQ01\t1",
        "commas.Current": b"series_id,year,period,value\nS,2013,Q01,1",
        "twice.Current": header + b"\tvalue \nS\t2013\tQ01\t1\t2",
        "empty.Current": b"",
    }
    data_dir = inputs.add(
        store_objects=[stored_object(*file) for file in files.items()]
    )
    assert as_multiset(load_data_files(spark, data_dir, target=target)) == as_multiset(
        [
            ("plain.Current", "S", 2013, "Q01", 1.5, ""),
            ("plain.Current", "short", None, None, None, None),
            ("plain.Current", "", None, None, None, None),
            ("mixed.AllData", '"T�', 2014, None, None, None),
        ]
    )
    missing_columns_error = "missing columns: series_id, year, period, value"
    assert dict(
        Table(spark, f"{target}/rejected_files").read().drop("header").collect()
    ) == {
        "commas.Current": missing_columns_error,
        "empty.Current": missing_columns_error,
        "twice.Current": "repeated column name",
    }


def test_normalize_headers_includes_empty_fields(spark, inputs):
    files = [
        stored_object("a.Current", b"\t year\t\tStd.  error\t\r\nx"),
        stored_object("b.Current", b"\nyear"),
    ]
    assert as_multiset(
        normalize_headers(spark, inputs.add(store_objects=files)).drop("object_key")
    ) == as_multiset(
        [
            (1, "", "", True, False),
            (2, " year", "year", False, True),
            (3, "", "", True, False),
            (4, "Std.  error", "Std. error", False, False),
            (5, "", "", True, False),
        ]
    )


def test_response_validation_returns_first_matching_verdict(spark, inputs):
    expected = {
        None: ("not_json", None),
        "<html>": ("not_json", None),
        f"[{{}}, [{RECORD}]": ("not_json", None),
        f"[{{}}, [{RECORD}]] trailing": ("not_json", None),
        "null": ("no_record_list", None),
        '{"error": 1}': ("no_record_list", None),
        "[{}]": ("no_record_list", None),
        "[{}, null]": ("no_record_list", None),
        f"[{{}}, {RECORD}]": ("no_record_list", None),
        json.dumps([{}, f"[{RECORD}]"]): ("no_record_list", None),
        "[{}, [ ]]": ("empty", 0),
        f"[{{}}, [{RECORD}, 5]]": ("missing_key", 2),
        f"[{{}}, [{RECORD}, null]]": ("missing_key", 2),
        f"[{{}}, [[{RECORD}]]]": ("missing_key", 1),
        '[{}, [{"Date": 1, "value": 1, "country": {"value": 1}}]]': ("missing_key", 1),
        '[{}, [{"date": 1, "country": {"value": 1}}]]': ("missing_key", 1),
        '[{}, [{"date": 1, "value": 1, "country": null}]]': ("missing_key", 1),
        f'[{{}}, [{{"date": 1, "value": 1, "country": "X"}}, {RECORD}]]': (
            "missing_key",
            2,
        ),
        '[{}, [{"date": null, "value": null, "country": {"value": null}}]]': ("ok", 1),
        '[{}, [{"date": [1], "value": "[..]", "country": {"value": {}}}]]': ("ok", 1),
        f" [null,\n [{RECORD}], 3] ": ("ok", 1),
    }
    responses = [response(i, body) for i, body in enumerate(expected)]
    responses += [
        response(i, {2018: 1}, status=status) for i, status in ((98, 400), (99, None))
    ]
    validated = validate_responses(spark, inputs.add(api_responses=responses * 2)).sort(
        "response_id"
    )
    actual = [(row.verdict, row.n_records) for row in validated.collect()]
    assert actual == [
        *expected.values(),
        ("request_failed", None),
        ("request_failed", None),
    ]


def test_flatten_responses_preserves_order_and_nulls(spark, inputs):
    values = {" 2018 ": " 5000000000 ", "2013Q1": None, 2016: 1.0}
    responses = read_input(
        spark, inputs.add(api_responses=[response(1, values)]), "api_responses"
    )
    records = flatten_responses(check_responses(responses)).select(
        "position", "year", "value"
    )
    assert as_multiset(records) == as_multiset(
        [(1, 2018, 5_000_000_000), (2, None, None), (3, 2016, None)]
    )


def test_snapshot_parsing_is_all_or_nothing(spark, inputs, target):
    body = '[{"value": " 7 ", "year": 2018, "country": " C\\u00f4te ", "x": []}, {"value": 1e3}]'
    malformed_bodies = [
        body[:-1],
        body + ",",
        body[:-1] + ", 1]",
        body[:-1] + ", null]",
        '{"year": 1}',
        "",
    ]
    bad_snapshots = [
        snapshot(f"bad{i}", text) for i, text in enumerate(malformed_bodies)
    ]
    data_dir = inputs.add(
        snapshot_files=[*bad_snapshots, snapshot("good", body), snapshot("empty", "[]")]
    )

    records = load_snapshot_records(spark, data_dir, target=target)
    assert as_multiset(
        records.select("object_key", "year", "value", "country")
    ) == as_multiset([("good", 2018, 7, "Côte"), ("good", None, None, None)])
    assert as_multiset(
        Table(spark, f"{target}/unreadable_snapshots").read()
    ) == as_multiset(bad_snapshots)


def test_current_figures_use_only_latest_snapshot(spark, inputs):
    duplicate_years = json.dumps(
        [{"year": 2013, "value": value} for value in (9, 10, None)]
    )
    snapshots = [
        snapshot("z", {2012: 1}, at=1),
        snapshot("a", {2014: 2}, at=2),
        snapshot("b", duplicate_years, at=2),
        snapshot("old", {2013: 1}, at=1, country="XAB"),
        snapshot("new", "[{", at=2, country="XAB"),
    ]
    snapshot_files = read_input(
        spark, inputs.add(snapshot_files=snapshots), "snapshot_files"
    )
    assert as_multiset(get_current_figures(snapshot_files)) == as_multiset(
        [("population", "XAA", 2013, 10)]
    )
