"""Parse and validate indicator API responses.

A body is ``[{"page", "pages", ...}, [{"date", "value", "country": {"value"}}, ...]]``. A *fetch*
consists of all pages and retries with the same feed and ``requested_at``, truncated to seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.documents import is_json, parse_document
from statmill.functions.numerals import to_integer
from statmill.functions.times import whole_seconds
from statmill.operators.cleaning import with_column_once
from statmill.operators.selection import SUCCEEDED_PREDICATE
from statmill.sources.snapshots import FEED_KEY, cast_record_fields

FETCH_KEY = [*FEED_KEY, "requested_at"]
VALID_RESPONSE_FILTER = "verdict = 'ok'"

# API query string for requesting a range of years.
YEAR_RANGE_QUERY = "format=json&date=%d:%d"
RECORD_ARRAY_SCHEMA_TEMPLATE = (
    "array<struct<date: {leaf}, value: {leaf}, country: struct<value: {leaf}>>>"
)
INDENTED_RECORD_FORMAT = (
    '  {\n    "year": %s,\n    "value": %s,\n    "country": %s\n  }'
)
REJECTED_SCHEMA = """
    response_id bigint, indicator string, country_code string, requested_at timestamp_ntz, page int,
    http_status int, verdict string, body string
"""


def check_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding ``verdict``, ``n_records``, ``expected_pages`` and ``records``.

    The verdict is ``ok`` or the first failed check: ``request_failed``, ``not_json``,
    ``no_record_list``, ``empty`` or ``missing_key``. One invalid record rejects the whole response.
    ``records`` holds the typed records and is null for invalid responses. Supports streaming input.
    """
    succeeded = F.expr(SUCCEEDED_PREDICATE)
    body_parts = F.col("_parts")
    records_json = F.col("_listed")
    records = F.col("_records")
    parsed = with_column_once(
        responses, "_parts", F.when(succeeded, parse_document("body", "array<string>"))
    ).withColumn("_listed", _extract_records_json(F.col("body"), F.get(body_parts, 1)))
    parsed = with_column_once(
        parsed,
        "_records",
        F.from_json(records_json, RECORD_ARRAY_SCHEMA_TEMPLATE.format(leaf="string")),
    )

    verdict = (
        F.when(~succeeded, "request_failed")
        .when(body_parts.isNull() & ~is_json("body"), "not_json")
        .when(records_json.isNull(), "no_record_list")
        .when(F.array_size(records) == 0, "empty")
        .when(_all_fields_non_null(records), "ok")
        # Parsing as variant is required to distinguish an explicit null from a missing key.
        .when(
            _all_fields_non_null(
                F.from_json(
                    records_json, RECORD_ARRAY_SCHEMA_TEMPLATE.format(leaf="variant")
                )
            ),
            "ok",
        )
        .otherwise("missing_key")
    )
    raw_elements = F.from_json(records_json, "array<string>")
    typed_records = F.transform(
        records,
        lambda record: F.struct(
            *cast_record_fields(record.date, record.value, record.country.value)
        ),
    )
    derived_columns = {
        "n_records": F.coalesce(F.array_size(records), F.array_size(raw_elements)),
        "expected_pages": to_integer(
            F.get_json_object(F.get(body_parts, 0), "$.pages")
        ),
        "records": F.when(F.expr(VALID_RESPONSE_FILTER), typed_records),
    }
    checked_responses = with_column_once(parsed, "verdict", verdict).withColumns(
        derived_columns
    )
    return checked_responses.drop("_parts", "_listed", "_records")


def _extract_records_json(body: Column, second_element: Column) -> Column:
    """Return the body's second element as JSON text if it is an array (not a stringified one)."""
    element_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(body), "$[1]", "variant")
    )
    is_stringified = body.contains('"[') & element_type.eqNullSafe("STRING")
    return F.when(second_element.startswith("[") & ~is_stringified, second_element)


def _all_fields_non_null(records: Column) -> Column:
    return F.forall(
        records,
        lambda record: record.date.isNotNull()
        & record.value.isNotNull()
        & record.country.value.isNotNull(),
    )


def truncate_requested_at(responses: DataFrame) -> DataFrame:
    """Truncate ``requested_at`` to seconds so that ``FETCH_KEY`` identifies a response's fetch."""
    return responses.withColumn("requested_at", whole_seconds(F.col("requested_at")))


def flatten_responses(checked_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per record, with a 1-based ``position``."""
    return checked_responses.select(
        "*", F.posexplode("records").alias("_index", "_record")
    ).selectExpr("response_id", "_index + 1 AS position", *FETCH_KEY, "_record.*")


def format_indented_records(body: Column | str) -> Column:
    """Format a valid response's records as indented JSON array elements, preserving values."""

    def to_json_literal(text: Column, variant: Column) -> Column:
        # The variant distinguishes strings from numbers; the raw text preserves a number's digits.
        serialized = F.to_json(variant)
        return F.coalesce(
            F.when(serialized.startswith('"'), serialized), text, F.lit("null")
        )

    def format_record(text_record: Column, variant_record: Column) -> Column:
        pairs = zip(
            *(
                (record.date, record.value, record.country.value)
                for record in (text_record, variant_record)
            )
        )
        return F.format_string(
            INDENTED_RECORD_FORMAT, *(to_json_literal(*pair) for pair in pairs)
        )

    records_json = F.get(parse_document(body, "array<string>"), 1)
    parsed = (
        F.from_json(records_json, RECORD_ARRAY_SCHEMA_TEMPLATE.format(leaf=leaf))
        for leaf in ("string", "variant")
    )
    return F.array_join(F.zip_with(*parsed, format_record), ",\n")


def rejected_responses(checked_responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their verdict and raw body."""
    return checked_responses.filter(f"NOT {VALID_RESPONSE_FILTER}").select(
        "response_id", *FETCH_KEY, "page", "http_status", "verdict", "body"
    )
