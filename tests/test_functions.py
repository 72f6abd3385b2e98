"""Tests for column expressions. All malformed inputs are synthetic."""

import re
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmill.functions.documents import is_json, parse_document
from statmill.functions.numerals import to_decimal, to_integer
from statmill.functions.objects import directory_of, is_safe_key, name_of
from statmill.functions.text import (
    collapse_white_space,
    decode_entities,
    ends_with_any,
    first_line,
)
from statmill.functions.times import (
    listing_time,
    snapshot_stamp,
    time_literal,
    whole_seconds,
)

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_is_strict(spark, sql_settings, ansi):
    sql_settings({"spark.sql.ansi.enabled": ansi})
    bad_integers = [
        "2013Q1",
        "2013.0",
        "\t13",
        "13\n",
        "١٣",
        "1 3",
        "-",
        "",
        "2147483648",
        None,
    ]
    assert_cases(
        spark,
        to_integer,
        {" 13 ": 13, "+007": 7, "-2": -2} | dict.fromkeys(bad_integers),
    )
    bad_decimals = [
        "1,5",
        "1.5(P)",
        "-",
        ".",
        "1e",
        "1.5d",
        "0x1p3",
        "inf",
        "NaN",
        "1.5\r",
        "\xa01",
    ]
    decimals = {" +1.5 ": 1.5, "1.5E+00": 1.5, ".5": 0.5, "5.": 5.0, "-2e-1": -0.2}
    assert_cases(spark, to_decimal, decimals | dict.fromkeys(bad_decimals))


def test_allow_nan_requires_exact_spelling(spark):
    values = apply(
        spark, lambda x: to_decimal(x, allow_nan=True), [" NaN", "nan", "-NaN"]
    )
    assert list(map(str, values)) == ["nan", "None", "None"]


@few_examples
@given(st.lists(st.text("0129+-.eE \tdxp", max_size=5), min_size=300, max_size=300))
def test_numeric_parsing_matches_python(spark, texts):
    int_re = re.compile(r" *[+-]?\d+ *")
    float_re = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    assert_cases(
        spark, to_integer, {t: int(t) if int_re.fullmatch(t) else None for t in texts}
    )
    assert_cases(
        spark,
        to_decimal,
        {t: float(t) if float_re.fullmatch(t) else None for t in texts},
    )


def test_collapse_white_space_matches_python_split(spark):
    texts = [
        f"{chr(codepoint)}a{chr(codepoint) * 2}b " for codepoint in range(1, 0x3100)
    ]
    assert apply(spark, collapse_white_space, texts) == [
        " ".join(text.split()) for text in texts
    ]


def test_html_entities_are_decoded_once(spark):
    cases = {
        "a &amp; b": "a & b",
        "&amp;lt;": "&lt;",
        "m&eacute;t&#233;&#xE9;&apos;": "météé'",
        "R&D &nothing;": "R&D &nothing;",
        "&#99999999;": "&#99999999;",
        None: None,
    }
    assert_cases(spark, decode_entities, cases)


def test_first_line_strips_bom_and_line_ending(spark):
    cases = {
        b"\xef\xbb\xbfa\tb\r\nc": "a\tb",
        b"only": "only",
        b"\nb": "",
        b"": "",
        b"\xe9\nb": "�",
    }
    assert_cases(spark, first_line, cases, "binary")


def test_suffixes_are_case_sensitive(spark):
    cases = {"a.txt": True, "a.TXT": False, "a.Current": True, "a.txt.bak": False}
    assert_cases(spark, lambda name: ends_with_any(name, [".txt", ".Current"]), cases)


def test_parses_listing_timestamps(spark):
    invalid = [
        "2/30/2025 8:30 AM",
        "1/2/2025 13:00 PM",
        "1/2/2025 0:30 AM",
        "1/2/25 8:30 AM",
        "x",
        "",
    ]
    valid = {
        " 5/8/2025  8:30 AM": datetime(2025, 5, 8, 8, 30),
        "11/17/2011 12:05 AM": datetime(2011, 11, 17, 0, 5),
        "01/02/2011 12:05 PM": datetime(2011, 1, 2, 12, 5),
        "3/9/2025 2:30 AM": datetime(2025, 3, 9, 2, 30),
    }
    assert_cases(spark, listing_time, valid | dict.fromkeys(invalid))


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 999999)
    assert_cases(
        spark, whole_seconds, {dst_gap_ts: datetime(2025, 3, 9, 2, 30)}, "timestamp_ntz"
    )
    assert_cases(
        spark, snapshot_stamp, {dst_gap_ts: "20250309_023000"}, "timestamp_ntz"
    )
    assert_cases(
        spark,
        lambda _: time_literal("2025-03-09T04:30+02:00"),
        {"": datetime(2025, 3, 9, 2, 30)},
    )


def test_is_json_requires_single_complete_value(spark):
    valid = ["null", " 1 ", '"a"', "[]", '{"a": 1, "a": 2}\n']
    malformed = [
        "",
        " ",
        "[1",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "{'a': 1}",
        "[NaN]",
        '["\\x"]',
        None,
    ]
    assert_cases(
        spark, is_json, dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    )


def test_parse_document_returns_null_on_schema_mismatch(spark):
    cases = {
        '[{"a": 1.0}, {"A": 2}]': ["1.0", None],
        '{"a": 1}': None,
        '[{"a": 1}, 2]': None,
    }
    assert_cases(
        spark, lambda text: parse_document(text, "array<struct<a: string>>").a, cases
    )


def test_object_keys_split_at_last_slash(spark):
    assert_cases(spark, directory_of, {"a/b/c.txt": "a/b/", "c.txt": "", "a/": "a/"})
    assert_cases(spark, name_of, {"a/b/c.txt": "c.txt", "c.txt": "c.txt", "a/": ""})


def test_is_safe_key_rejects_path_traversal_and_malformed_keys(spark):
    safe = ["a/b.txt", "_a", ".a/..b", "a & é.txt"]
    unsafe = ["", "/a", "../a", "a/../../b", "a/./b", "a//b", "a/", "a\\b", "a\0"]
    assert_cases(
        spark, is_safe_key, dict.fromkeys(safe, True) | dict.fromkeys(unsafe, False)
    )
