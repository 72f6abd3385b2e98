"""Column expressions that process a text's words and characters in near-linear time."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values`` with ``combine`` in O(log n) passes."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, apply_pass)

    return bind(values.cast("array<int>"), scan)


def substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each span, a struct of ``start`` and ``end`` code point offsets.

    Slices fixed-width UTF-32, because UTF-8 would require a scan from the start for every span.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substring(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.decode(F.concat(F.lit(UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda s: extract_span(encoded, s)),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame that, unlike ``createDataFrame``, starts no Python workers."""
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))
