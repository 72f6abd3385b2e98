"""Helpers for comparing a job's output with its reference SQL spec."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from statmill.sources.inputs import SCHEMAS, input_path
from statmill.specs import build_spec_sql

# Summation order affects the low bits of a float, which can change its rounding to nine decimals.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 2e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_spec(spec_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL spec in DuckDB and return its result."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(build_spec_sql(spec_name)))


def assert_matches_spec(result: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the named SQL spec."""
    assert_same_table(result.toArrow(), run_spec(spec_name, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, including duplicates, in any order."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        is_close = math.isclose(
            got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
        return is_close or (math.isnan(got) and math.isnan(wanted))
    return got == wanted
