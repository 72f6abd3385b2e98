"""Store intermediate data in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.session import is_local
from statmill.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_BYTES = 128 << 20
# Estimated hash table size per field, excluding variable-length data.
FIELD_BYTES = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="statmill-"))
    return context.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> str:
    return filesystem.create_session_folder(spark, shared)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Its data is retained until the session ends."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result along with its ``measure`` aggregate."""
    materialized = materialize(rows)
    return materialized, materialized.agg(measure).first()[0]


def is_small(rows: DataFrame) -> Column:
    """Build an aggregate testing if ``rows`` fits the broadcast limit. Requires a flat schema."""
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, data_type in rows.dtypes
        if data_type in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, F.lit(FIELD_BYTES * len(rows.columns)).cast("bigint"))
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= MAX_BROADCAST_BYTES


def broadcast_or_materialize(rows: DataFrame, small: bool) -> DataFrame:
    """Mark the lookup side of a join for broadcast if it is ``small``.

    Otherwise, materialize it and hint a sort-merge join. Both sides are then reshuffled, which lets
    Spark split skewed partitions.
    """
    return F.broadcast(rows) if small else materialize(rows).hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure the lookup side of a join, and mark it for broadcast only if it is small enough.

    This costs an extra pass over ``rows``. Use it when Spark cannot estimate the size and the other
    side is expensive to shuffle.
    """
    return broadcast_or_materialize(rows, rows.agg(is_small(rows)).first()[0])
