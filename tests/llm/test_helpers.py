from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmill.llm import joins
from statmill.llm.expressions import prefix_scan, substrings
from statmill.llm.training import bounded_sample, calibrate, sigmoid
from tests.llm.corpus import create_df, collect_sorted_rows


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    arrays = [list(range(3, 3 + n)) for n in (0, 1, 2, 7, 8, 9, 1000)]
    df = create_df(spark, [(values,) for values in arrays], "xs array<int>")
    for values, totals in df.select(
        "xs", prefix_scan(F.col("xs"), lambda a, b: a + b)
    ).collect():
        assert totals == list(accumulate(values))


def test_substrings_use_code_point_offsets(spark):
    text = "a😀﻿é-z"
    spans = [(0, 2), (2, 4), (3, 3), (5, 40), (4, 2)]
    spans_col = F.array(
        *(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in spans)
    )
    result = spark.range(1).select(substrings(F.lit(text), spans_col)).first()[0]
    assert result == [text[start:end] for start, end in spans]


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn(
        "kind", F.expr("if(id < 7, 'rare', if(id < 9, NULL, 'hot'))")
    )
    sample = bounded_sample(df, 50, ["id"], F.col("kind"))
    assert collect_sorted_rows(sample.groupBy("kind").count()) == [
        ("hot", 50),
        ("rare", 7),
    ]
    assert collect_sorted_rows(
        bounded_sample(df.repartition(3), 50, ["id"], F.col("kind"))
    ) == collect_sorted_rows(sample)


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, sql_settings
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(9000).withColumn("key", F.expr("if(id < 6000, NULL, id)"))
    lookup = create_df(
        spark, [(None, "hot"), (8000, "cold")], "key bigint, value string"
    )
    joined = joins.join_lookup(df, lookup, ["key"], "left", spread="id")
    assert collect_sorted_rows(joined.groupBy("value").count()) == [
        ("cold", 1),
        ("hot", 6000),
        (None, 2999),
    ]
    assert (
        max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
        < 2000
    )


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < sigmoid(3 * margins - 1)
    features = np.column_stack([margins, np.ones(len(margins))])
    assert calibrate(features, labels) == pytest.approx([3, -1], abs=0.15)


def test_duplicate_rows_count_toward_sample_limit(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS doc_id")
    assert bounded_sample(df, 100, ["doc_id"]).count() == 99
