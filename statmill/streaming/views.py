"""Incremental view maintenance: recompute only the keys affected by each micro-batch.

This supports results that streaming aggregations cannot express, such as sums of revised values
and retracted alerts. The history is stored as narrow rows sorted by key. A batch reads only the
parts in its key range, and shuffles only matching rows if its keys are few enough to broadcast.
"""

from pyspark.sql import Column, DataFrame

from statmill.actions import run_concurrently
from statmill.operators.joins import filter_by_keys
from statmill.storage.tables import KeyedTable, LogTable
from statmill.streaming.runner import StreamRunner, Transform


def refresh_keys(
    view: KeyedTable,
    source: DataFrame,
    batch: DataFrame,
    transform: Transform,
    label: str,
    is_tombstone: Column | None = None,
) -> None:
    """Recompute the view's rows for the keys in ``batch`` by applying ``transform`` to ``source``.

    Any key may end up with no rows, so a tombstone is written for each. To avoid that, have
    ``transform`` return a row for every key and pass ``is_tombstone`` to identify the deletes.
    """
    affected_keys = batch.select(*view.keys)
    delete_keys = affected_keys.distinct() if is_tombstone is None else None
    view.upsert(
        transform(filter_by_keys(source, affected_keys)),
        delete_keys,
        label,
        is_tombstone,
    )


def maintain_view(
    runner: StreamRunner,
    stream: DataFrame,
    view: KeyedTable,
    condense: Transform,
    transform: Transform,
) -> DataFrame:
    """Maintain ``view`` as ``transform`` applied to all rows streamed so far, and return its rows.

    Each batch is appended to a log after ``condense`` drops rows that cannot affect the result.
    ``transform`` must be insensitive to duplicate rows.
    """
    schema = stream.schema.toNullable()
    log = LogTable(
        runner.spark, f"{runner.target}/seen", schema, view.max_changes, view.keys
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        history = log.read().unionByName(batch)
        run_concurrently(
            runner.spark,
            lambda: log.append(batch, label),
            lambda: refresh_keys(view, history, batch, transform, label),
        )

    runner.drain(stream, process_batch, condense)
    return view.read()
