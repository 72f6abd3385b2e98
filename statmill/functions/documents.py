"""Strict parsing of complete JSON documents.

By default ``from_json`` ignores text after the first value, returns partial results for malformed
documents and treats a single object as a one-element array. The text is therefore wrapped in an
envelope, which parses to exactly its two fields only if the text is one well-formed value. The
sentinel field name is random, so the input cannot close the envelope and inject another.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = f"seal_{uuid4().hex}"


def _parse_wrapped_value(text: Column | str, data_type: str) -> Column:
    """Parse the text into a one-element array, or null if it is not exactly one JSON value."""
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{SENTINEL_FIELD}":{{"held":['),
            text,
            F.lit(f'],"{SENTINEL_FIELD}":null}}}}'),
        ),
        f"{SENTINEL_FIELD} map<string, array<{data_type}>>, corrupt string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"},
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        payload = parsed[SENTINEL_FIELD]["held"]
        keys_match = F.map_keys(parsed[SENTINEL_FIELD]) == F.lit(
            ["held", SENTINEL_FIELD]
        )
        return F.when(
            keys_match & parsed.corrupt.isNull() & (F.size(payload) == 1), payload
        )

    # Transforming a one-element array binds the result, so it is parsed once for all three checks.
    return F.get(F.transform(F.array(envelope), unwrap_if_valid), 0)


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON value of any type."""
    return _parse_wrapped_value(text, "string").isNotNull()


def parse_document(text: Column | str, data_type: str) -> Column:
    """Parse the text as ``data_type``; null unless it is one complete JSON value of that schema.

    Where ``data_type`` expects a string, any other JSON value is returned as JSON text.
    """
    return F.get(_parse_wrapped_value(text, data_type), 0)


def parse_records(text: Column | str, fields: str) -> Column:
    """Parse the text as structs of ``fields``; null unless it is a valid JSON array of objects."""
    parsed = F.array(parse_document(text, f"array<struct<{fields}>>"))
    return F.get(F.filter(parsed, lambda records: F.forall(records, F.isnotnull)), 0)
