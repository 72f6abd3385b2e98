"""Parquet output tables with atomic commits.

Each *commit* is an ordinary Spark write to a new numbered subfolder, and becomes visible only once
Spark has written its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a job can safely be
interrupted at any point, and a DataFrame keeps seeing the table version it was read from. A table
supports only one writer at a time.

A write may have a *label*, such as a batch ID. Writes whose label is already committed are skipped,
which makes replays after a restart idempotent.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill.errors import MissingInputError
from statmill.storage import filesystem
from statmill.storage.scratch import broadcast_or_materialize, is_small
from statmill.storage.sieve import split_by_bloom_filter

FULL, PARTIAL = "full", "partial"
COMPACTION = "compaction"
# Above this table size, it is worth measuring the changed keys to avoid shuffling the whole table.
LARGE_TABLE_BYTES = 32 << 20


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. The ``limit(0)`` lets the optimiser eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


class Commit(NamedTuple):
    """A completed write: all rows of the table (full) or an incremental change (partial)."""

    number: int
    kind: str
    label: str
    path: str


class Table:
    """A table that is updated by replacing all of its rows.

    With a ``schema``, a table that was never written reads as empty instead of raising. With
    ``max_changes``, the table is compacted once that many partial commits have accumulated. With
    ``sorted_by``, filters on the first sort column benefit from data skipping: every file is
    sorted, and full writes are also range-partitioned at the cost of a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        max_changes: int | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.max_changes = max_changes
        self.sorted_by = list(sorted_by)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        commits = []
        for name in filesystem.list_completed_outputs(self.spark, self.path):
            number, kind, _attempt, label = name.split("-", 3)
            commits.append(
                Commit(int(number), kind, unquote(label), f"{self.path}/{name}")
            )
        return sorted(commits)

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(self._live_commits(), self.schema)

    def read_existing(self) -> DataFrame:
        """Like ``read``, but raises ``MissingInputError`` if the table was never written."""
        if not self.exists():
            raise MissingInputError(f"No table has been written at {self.path}.")
        return self.read()

    def replace(self, df: DataFrame, label: str = "") -> Self:
        """Replace the table's contents with ``df``."""
        return self._commit(self._conform(df), FULL, label)

    def initialize(self, df: DataFrame) -> Self:
        """Write ``df`` as the initial contents, unless the table already exists."""
        df = self._conform(df)
        return self if self.exists() else self.replace(df)

    def compact(self) -> Self:
        """Rewrite the current rows as one commit, which makes all earlier commits obsolete."""
        return self.replace(self.read())

    def obsolete_paths(self) -> list[str]:
        """List folders that new readers no longer need. Cleanup is left to the storage owner."""
        live_commits = self._live_commits()
        return [
            commit.path
            for commit in self.commits()
            if commit.number < live_commits[0].number
        ]

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        last_full = max(
            (commit.number for commit in commits if commit.kind == FULL), default=0
        )
        return [commit for commit in commits if commit.number >= last_full]

    def _scan(self, commits: Sequence[Commit], schema: StructType | None) -> DataFrame:
        if commits:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*(commit.path for commit in commits))
        if schema is None:
            raise MissingInputError(f"No table has been written at {self.path}.")
        return create_empty_df(self.spark, schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        self.schema = self.schema or df.schema.toNullable()
        return df.select(*self.schema.names).to(self.schema)

    def _next_number(self) -> int:
        return max((commit.number for commit in self.commits()), default=0) + 1

    def _compact_if_due(self) -> None:
        if self.max_changes and len(self._live_commits()) > self.max_changes:
            self.compact()

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        number: int | None = None,
        **options: int,
    ) -> Self:
        if label and number is None and self.has(label):
            return self
        number = number or self._next_number()
        # The random attempt ID prevents a retry from colliding with a failed attempt's output.
        name = f"{number:08d}-{kind}-{uuid4().hex[:8]}-{quote(label, safe='')}"
        if sort_columns := self.sorted_by:
            df = (
                df.sort(sort_columns)
                if kind == FULL
                else df.sortWithinPartitions(sort_columns)
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options).parquet(f"{self.path}/{name}")
        return self


class LogTable(Table):
    """A table that supports appends."""

    def append(
        self, df: DataFrame, label: str = "", rows_per_file: int | None = None
    ) -> Self:
        """Append ``df`` to the table."""
        self._compact_if_due()
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        return self._commit(self._conform(df), PARTIAL, label, **options)

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows of a single commit."""
        return self._scan([commit], self.schema)


class KeyedTable(Table):
    """A merge-on-read table with upserts and deletes by key.

    Keys must be non-null. A key may have several rows, which are always replaced together. Write
    cost is proportional to the size of the change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        max_changes: int | None = 16,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, max_changes, sorted_by)
        self.keys = list(keys)

    def upsert(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        label: str = "",
        withdrawn: Column | None = None,
    ) -> Self:
        """Upsert ``df`` by key and delete the keys in ``remove``. Upserts take precedence.

        Rows matching the ``withdrawn`` predicate are treated as keys in ``remove`` instead.
        """
        self._compact_if_due()
        is_removed = F.lit(False) if withdrawn is None else withdrawn.eqNullSafe(True)
        changes = self._conform(df).withColumn("_removed", is_removed)
        if remove is not None:
            tombstones = remove.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned_changes = changes.withColumn("_commit", F.lit(self._next_number()))
        return self._commit(versioned_changes, PARTIAL, label)

    def read(self) -> DataFrame:
        """Read the current version, taking each key's rows from the latest commit to modify it."""
        commits = self._live_commits()
        partial_commits = [commit for commit in commits if commit.kind == PARTIAL]
        if not partial_commits:
            return self._scan(commits, self.schema)

        df = changes = self._scan(partial_commits, self._change_schema())
        if commits[0].kind == FULL:
            base = self._scan(commits[:1], self.schema)
            df = base.selectExpr("*", "false AS _removed", "0 AS _commit").unionByName(
                changes
            )
        if len(commits) > 1:
            total_bytes = sum(
                filesystem.size(self.spark, commit.path) for commit in commits
            )
            df = self._drop_superseded(
                df, changes, large=total_bytes > LARGE_TABLE_BYTES
            )
        return df.filter("NOT _removed").drop("_removed", "_commit")

    def read_versions(self) -> DataFrame:
        """Read the last full commit and later changes in one scan, unmerged. Requires a schema.

        Change rows have a ``_commit`` number and a ``_removed`` flag; both are null for rows of the
        full commit. This lets callers filter by key before merging.
        """
        return self._scan(self._live_commits(), self._change_schema())

    def upserted_since(self, start: Commit) -> DataFrame:
        """Read all rows upserted after ``start``, including superseded ones. Requires a schema."""
        later_commits = [
            commit
            for commit in self.commits()
            if commit.kind == PARTIAL and commit.number > start.number
        ]
        changes = self._scan(later_commits, self._change_schema())
        return changes.filter("NOT _removed").drop("_removed", "_commit")

    def compact_by_bucket(self, n_buckets: int) -> Self:
        """Compact one hash bucket of keys at a time, skipping completed buckets on restart.

        An empty partial commit marks the start. Once all rows have been rewritten after it, an
        empty full commit with the same number makes all earlier commits obsolete.
        """
        empty_df = self.read().limit(0)
        live_commits = self._live_commits()
        start_markers = [
            commit
            for commit in live_commits
            if commit.label == COMPACTION and commit.number > live_commits[0].number
        ]
        start = start_markers[-1].number if start_markers else self._next_number()
        if not start_markers:
            marker = empty_df.selectExpr("*", "false AS _removed", "0 AS _commit")
            self._commit(marker, PARTIAL, COMPACTION, start)
        row_bucket = F.pmod(F.xxhash64(*self.keys), F.lit(n_buckets))
        for bucket in range(n_buckets):
            label = f"{COMPACTION}-{start}-{bucket}-of-{n_buckets}"
            self.upsert(self.read().filter(row_bucket == bucket), label=label)
        return self._commit(empty_df, FULL, "", start)

    def _drop_superseded(
        self, df: DataFrame, changes: DataFrame, large: bool
    ) -> DataFrame:
        """Drop superseded row versions. For large tables, avoid shuffling unchanged rows."""
        latest_commits = changes.groupBy(*self.keys).agg(
            F.max("_commit").alias("_commit")
        )
        unchanged = None
        if large:
            can_broadcast, n_keys = latest_commits.agg(
                is_small(latest_commits), F.count("*")
            ).first()
            latest_commits = broadcast_or_materialize(latest_commits, can_broadcast)
            if not can_broadcast:
                df, unchanged = split_by_bloom_filter(
                    df, changes.select(*self.keys), n_keys
                )
        same_key = " AND ".join(f"old.{key} = new.{key}" for key in self.keys)
        is_superseded = F.expr(f"{same_key} AND old._commit < new._commit")
        current = df.alias("old").join(
            latest_commits.alias("new"), is_superseded, "left_anti"
        )
        return current if unchanged is None else current.unionByName(unchanged)

    def _change_schema(self) -> StructType | None:
        if self.schema is None:
            return None
        return (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_commit", "integer")
        )
