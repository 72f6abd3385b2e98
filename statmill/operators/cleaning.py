"""Normalize column names, trim strings and cast numeric strings."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.numerals import to_decimal, to_integer


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip column names and collapse their internal whitespace to a single space.

    Raises ``ValueError`` if this would produce duplicate column names.
    """
    names = [" ".join(name.split()) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Column names collide after cleaning: {duplicates}")
    return df.toDF(*names)


def trim_strings(df: DataFrame, verbatim: Sequence[str] = ()) -> DataFrame:
    """Trim leading and trailing spaces from top-level string columns not listed in ``verbatim``.

    Tabs and non-breaking spaces are preserved.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {
            name: F.trim(_quoted_column(name))
            for name in string_cols
            if name not in verbatim
        }
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null instead of raising.

    A string is cast to ``int``, ``bigint`` or ``double`` only if it is a well-formed number or, for
    a double, ``NaN``.
    """
    current_types = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if current_types[name] == "string" and data_type in ("int", "bigint"):
            return to_integer(_quoted_column(name), data_type)
        if current_types[name] == "string" and data_type == "double":
            return to_decimal(_quoted_column(name), allow_nan=True)
        return _quoted_column(name).try_cast(data_type)

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, and evaluate it only once.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter
    on the column. Wrapping it in a generator (``explode``) prevents that.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
