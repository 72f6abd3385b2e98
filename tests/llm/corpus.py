"""Synthetic test documents, and helpers for comparing a report with its reference SQL spec."""

import random
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.specs import build_spec_sql
from tests.comparison import assert_same_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc text_id dropped digest hits words score label votes spans candidates host path rule verdict
    site bucket component length row kept margins family parts branch _salt _right_doc_id a.b
""".split()


def random_words(
    count: int, seed: object, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    count: int, seed: object, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(count, seed, alphabet))


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return spark.createDataFrame(
        pa.table(dict(zip(names, map(pa.array, columns)))), schema
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` missing from ``df``."""
    extra_cols = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (result.select(*columns) if columns else result).collect()), key=repr
    )


def assert_rows(result: DataFrame, expected) -> None:
    assert collect_sorted_rows(result) == sorted(expected, key=repr)


def assert_matches_sql(result: DataFrame, spec_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(build_spec_sql(spec_name)))
    assert expected.num_rows
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def assert_native_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "Loop")
        if node in plan
    ]
