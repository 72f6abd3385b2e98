import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statmill.operators.aggregation import (
    argmax_by_group,
    mean_stddev,
    with_group_aggregate,
)
from statmill.operators.changes import summarize_changes, select_rows_to_upsert
from statmill.operators.cleaning import cast_columns, normalize_columns, trim_strings
from statmill.operators.joins import as_of_join, enrich_by_key
from statmill.operators.ranking import latest_per_key, preview
from statmill.operators.selection import (
    filter_equals,
    filter_fetched,
    filter_range,
    select_and_rename,
)
from tests.builders import as_multiset, day


def test_normalize_columns_strips_whitespace_and_preserves_case_and_dots(spark):
    padded = (
        spark.range(1)
        .select("id", "id", "id")
        .toDF("series_id   ", "\t Std.  error", "  value")
    )
    cleaned = normalize_columns(padded)
    assert cleaned.columns == ["series_id", "Std. error", "value"]
    assert normalize_columns(cleaned).columns == cleaned.columns


def test_normalize_columns_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="value"):
        normalize_columns(spark.range(1).select("id", "id").toDF("value", " value"))


def test_trim_strings_removes_only_outer_spaces_from_top_level_strings(spark):
    df = spark.createDataFrame([(" a  b ", "\tc\xa0", "  ", [" d "], " e ")])
    trimmed = trim_strings(
        df.toDF("a.b", "c`", "blank", "nested", "kept"), verbatim=["kept"]
    )
    assert tuple(trimmed.first()) == ("a  b", "\tc\xa0", "", [" d "], " e ")


def test_cast_columns_nulls_invalid_values_and_is_idempotent(spark):
    types = {"year": "int", "value": "double", "flag": "boolean"}
    df = spark.createDataFrame(
        [("13", "1.5", "true"), ("2013Q1", "-", "?")], list(types)
    )
    recast_df = cast_columns(cast_columns(df, types), types)
    assert dict(recast_df.dtypes) == types
    assert as_multiset(recast_df) == as_multiset([(13, 1.5, True), (None, None, None)])


def test_filters_and_projection(spark):
    df = spark.createDataFrame(
        [(2012, "a"), (2013, "a"), (2018, "A"), (None, "a")], ["year", "id"]
    )
    assert as_multiset(filter_range(df, "year", 2013, 2018)) == as_multiset(
        [(2013, "a"), (2018, "A")]
    )
    assert as_multiset(filter_equals(df, id="A", year=2018)) == as_multiset(
        [(2018, "A")]
    )
    assert select_and_rename(df, ["id"], {"year": "when"}).columns == ["id", "when"]


def test_filter_fetched_drops_failed_and_empty_downloads(spark):
    rows = [
        (200, b"x"),
        (399, b"x"),
        (400, b"x"),
        (None, b"x"),
        (200, b""),
        (200, None),
    ]
    downloads = spark.createDataFrame(rows, "http_status int, content binary")
    assert as_multiset(filter_fetched(downloads)) == as_multiset(rows[:2])


def test_stddev_is_null_for_single_value_and_mean_is_null_for_empty_input(spark):
    df = spark.createDataFrame([(4.0,), (None,)], "value double")
    assert as_multiset(mean_stddev(df, "value")) == as_multiset([(1, 4.0, None)])
    assert as_multiset(mean_stddev(df.limit(0), "value")) == as_multiset(
        [(0, None, None)]
    )


def test_argmax_ranks_null_lowest_nan_highest_and_breaks_ties_by_label(spark):
    totals = {
        "tie": (5.0, 5.0),
        "none": (None, None),
        "low": (-1.0, None),
        "nan": (float("nan"), 9.0),
    }
    rows = [
        (key, 2001 + i, total)
        for key, pair in totals.items()
        for i, total in enumerate(pair)
    ]
    best_years = argmax_by_group(
        spark.createDataFrame(rows, ["key", "year", "total"]), ["key"], "total", "year"
    )
    assert dict(best_years.select("key", "year").collect()) == {
        "tie": 2002,
        "none": 2002,
        "low": 2001,
        "nan": 2001,
    }


def test_group_aggregate_is_exact_for_hot_key(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 4000, -1, id DIV 3) AS key")
    rows = with_group_aggregate(df, ["key"], "size", F.sum, F.lit(1), "id").collect()
    group_sizes = Counter(row.key for row in rows)
    assert len(rows) == 5000 and all(row.size == group_sizes[row.key] for row in rows)


def test_latest_per_key_keeps_latest_row_and_ranks_null_lowest(spark):
    rows = [("a", 1, 9), ("a", 2, None), ("a", 2, -5), ("a", 2, -5), ("b", None, None)]
    latest = latest_per_key(
        spark.createDataFrame(rows, ["key", "t", "v"]), ["key"], ["t", "v"]
    )
    assert as_multiset(latest) == as_multiset([("a", 2, -5), ("b", None, None)])


def test_preview_without_grouping_keys(spark):
    assert sorted(row.row_no for row in preview(spark.range(100), 3).collect()) == [
        1,
        2,
        3,
    ]


def test_enrich_by_key_keeps_unmatched_facts_and_emits_one_row_per_match(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], ["id", "year"])
    lookup = spark.createDataFrame([(1, 10), (1, 11), (None, 12)], ["year", "n"])
    expected = [("a", 1, 10), ("a", 1, 11), ("b", 2, None), ("c", None, None)]
    assert as_multiset(enrich_by_key(facts, lookup, ["year"])) == as_multiset(expected)


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(1)
    facts = [
        (rng.choice(["a", "b", "c", None]), day(rng.randrange(60) / 400))
        for _ in range(200)
    ]
    versions = [
        (rng.choice("ab"), day(rng.randrange(5, 60) / 400), f"v{i}") for i in range(50)
    ]

    def get_version_as_of(key, time):
        candidates = [
            (ts, version)
            for version_key, ts, version in versions
            if version_key == key and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    joined = as_of_join(
        spark.createDataFrame(facts, "key string, time timestamp_ntz"),
        spark.createDataFrame(
            versions, "key string, time timestamp_ntz, version string"
        ),
        ["key"],
        "time",
        "version",
    )
    assert as_multiset(joined) == as_multiset(
        [(*fact, get_version_as_of(*fact)) for fact in facts]
    )


def test_upsert_selects_only_new_or_higher_ranked_rows(spark):
    stored = spark.createDataFrame(
        [(key, 5, "old") for key in "abc"], ["key", "rank", "note"]
    )
    incoming = spark.createDataFrame(
        [("a", 4), ("b", 5), ("c", 6), ("c", 7), ("d", 1)], ["key", "rank"]
    )
    upserts = select_rows_to_upsert(stored, incoming, ["key"], ["rank"])
    assert as_multiset(upserts) == as_multiset([("c", 7, "old"), ("d", 1, None)])


def test_summarize_changes_returns_names_or_counts(spark):
    rows = [
        ("d/", 1, "b", "added"),
        ("d/", 1, "a", "added"),
        ("d/", None, "c", "deleted"),
    ]
    changes = spark.createDataFrame(rows, ["directory", "page_id", "name", "action"])
    assert tuple(summarize_changes(changes).first()) == (
        "d/",
        1,
        ["a", "b"],
        [],
        ["c"],
        0,
        0,
    )
    assert tuple(summarize_changes(changes, with_names=False).first()) == (
        "d/",
        1,
        2,
        0,
        1,
        0,
        0,
    )
