"""Helpers for joining a large table to a lookup table whose size is not known in advance."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.expressions import bind
from statmill.storage.scratch import materialize_with_metric

MAX_BROADCAST_BYTES = 32 << 20
NUM_SALTS = 1024


def text_id() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id``."""
    return F.xxhash64("text").alias("text_id")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def materialize_for_broadcast(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of shards needed to broadcast it."""
    df, size_bytes = materialize_with_metric(
        df, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return df, (size_bytes or 0) // MAX_BROADCAST_BYTES + 1


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Column | str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, broadcasting the lookup only if its measured size is small enough.

    If the join keys may be skewed, set ``spread`` to a column that varies within a key. A join with
    a large lookup is then salted on it, and lookup rows are replicated only for salts that occur.
    """
    lookup, num_shards = materialize_for_broadcast(lookup)
    if num_shards == 1:
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    if spread is None:
        return null_safe_join(df, lookup.hint("merge"), keys, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(NUM_SALTS)))
    salted_lookup = null_safe_join(
        salted.select(*keys, "_salt").distinct(), lookup.hint("merge"), keys
    )
    return null_safe_join(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``."""
    wrapped = docs.select("doc_id", F.struct("*").alias("doc"))
    excluded_ids = excluded.select("doc_id").distinct()
    return join_lookup(wrapped, excluded_ids, ["doc_id"], "left_anti").select("doc.*")


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct and left join ``edits`` on ``doc_id`` and ``text_id``."""
    wrapped = docs.select("doc_id", text_id(), F.struct("*").alias("doc"))
    return join_lookup(wrapped, edits, ["doc_id", "text_id"], "left")


def edit_texts(
    df: DataFrame, condition: Column, edit_fn: Callable[[Column], Column]
) -> DataFrame:
    """Edit ``doc.text`` in rows matching ``condition``, updating ``doc.n_chars`` if it exists."""

    def update_doc(text: Column) -> Column:
        doc = F.col("doc").withField("text", text)
        doc_schema = df.schema["doc"].dataType
        if "n_chars" in doc_schema.names:
            return doc.withField(
                "n_chars", F.length(text).cast(doc_schema["n_chars"].dataType)
            )
        return doc

    edited_doc = bind(edit_fn(F.col("doc.text")), update_doc)
    return df.withColumn("doc", F.when(condition, edited_doc).otherwise(F.col("doc")))
