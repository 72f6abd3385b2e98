"""Fuzz tests comparing the JSON decoders with Python's parser on randomly corrupted documents."""

import json
import random
import re

from statmill.plans.indicators.history import load_snapshot_records
from statmill.plans.indicators.ingest import validate_responses
from tests.builders import as_multiset, response, snapshot

JSON_FRAGMENTS = [
    *'"\\{}[],: \n\t\x01+-0',
    "null",
    ".5",
    "e3",
    "NaN",
    "[]",
    "{}",
    '"value":3,',
    "9" * 20,
]
INJECTION_SUFFIXES = [
    '],"x":[',
    '],"closed":true}',
    '],"held":[[]',
    ']},"x":{"held":[',
    "]}}",
]
INVALID_JSON = object()


def generate_corrupted_documents(text: str) -> list[str]:
    rng, documents = random.Random(9), []
    for _ in range(3000):
        start = rng.randrange(len(text) + 1)
        fragment = rng.choice(JSON_FRAGMENTS) if rng.random() < 0.8 else ""
        documents.append(text[:start] + fragment + text[start + rng.randrange(3) :])
    return documents + [text + suffix for suffix in INJECTION_SUFFIXES]


def parse(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID_JSON


def parse_integer(value: object, bits: int) -> int | None:
    integer_match = re.fullmatch(r" *[+-]?[0-9]+ *", str(value))
    return int(value) if integer_match and -(2**bits) <= int(value) < 2**bits else None


def verdict(document: object) -> str:
    match document:
        case [_, [], *_]:
            return "empty"
        case [_, [*records], *_]:
            return "ok" if all(map(is_complete, records)) else "missing_key"
    return "not_json" if document is INVALID_JSON else "no_record_list"


def is_complete(record: object) -> bool:
    match record:
        case {"date": _, "value": _, "country": {"value": _}}:
            return True
    return False


def test_corrupted_response_verdicts_match_python_parser(spark, inputs):
    bodies = generate_corrupted_documents(
        '[{"pages":2},[{"date":"2018","value":null,"country":{"value":"A"}}]]'
    )
    inputs.add(api_responses=[response(i, body) for i, body in enumerate(bodies)])
    actual_df = validate_responses(spark, inputs.dir).select("response_id", "verdict")
    assert dict(actual_df.collect()) == {
        i: verdict(parse(body)) for i, body in enumerate(bodies)
    }


def test_corrupted_snapshot_records_match_python_parser(spark, inputs):
    bodies = generate_corrupted_documents(
        '[{"year":"2018","value":5},{"year":2017,"value":null}]'
    )
    expected = [
        (
            str(i),
            parse_integer(record.get("year"), 31),
            parse_integer(record.get("value"), 63),
        )
        for i, document in enumerate(map(parse, bodies))
        if isinstance(document, list)
        and all(isinstance(record, dict) for record in document)
        for record in document
    ]
    inputs.add(snapshot_files=[snapshot(str(i), body) for i, body in enumerate(bodies)])
    actual_df = load_snapshot_records(spark, inputs.dir).select(
        "object_key", "year", "value"
    )
    assert as_multiset(actual_df) == as_multiset(expected)
