"""Validate API responses and ingest them as snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import cached, run_concurrently
from statmill.functions.times import time_literal
from statmill.operators.joins import enrich_by_key, filter_by_keys
from statmill.operators.ranking import latest_per_key
from statmill.sources.inputs import SCHEMAS, read_input
from statmill.sources.responses import (
    FETCH_KEY,
    VALID_RESPONSE_FILTER,
    REJECTED_SCHEMA,
    truncate_requested_at,
    check_responses,
    rejected_responses,
)
from statmill.sources.snapshots import FEED_KEY, snapshot_key, explode_snapshot_records
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import KeyedTable, LogTable

PART_KEYS = ["object_key", "page"]
PART_SCHEMA = f"{SCHEMAS['snapshot_files']}, page int, response_id bigint"


class SnapshotStore:
    """Tables of ingested snapshots and rejected responses in the ``target`` folder.

    Each snapshot is stored as one JSON array of records per fetched page, all sharing the same
    ``object_key``, so a large fetch never has to fit in a single row.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.parts = KeyedTable(spark, f"{target}/snapshots", PART_KEYS, PART_SCHEMA)
        self.rejected = LogTable(spark, f"{target}/rejected_responses", REJECTED_SCHEMA)
        self.handled = LogTable(
            spark, f"{target}/handled_responses", "response_id bigint"
        )

    def ingest(self, responses: DataFrame, since: str | datetime | None = None) -> None:
        """Store a snapshot for each fetch with a valid response, and quarantine invalid responses.

        Previously ingested responses are not parsed again. A later retry overwrites the stored
        page. If ``since`` is set, earlier requests are not read.
        """
        if since:
            responses = responses.filter(F.col("requested_at") >= time_literal(since))
        if self.handled.exists():
            unprocessed = responses.join(
                self.handled.read(), "response_id", "left_anti"
            )
            responses = filter_by_keys(responses, unprocessed.select("response_id"))
        checked = check_responses(responses).drop("n_records", "expected_pages")
        records_json = F.to_json("records", {"ignoreNullFields": "false"})
        checked = checked.withColumn("body", F.coalesce(records_json, "body")).drop(
            "records"
        )
        with cached(checked) as n_new:
            if not n_new and self.handled.exists():
                return
            run_concurrently(
                self.spark,
                lambda: self._store(checked.filter(VALID_RESPONSE_FILTER)),
                lambda: self._quarantine(rejected_responses(checked)),
            )
            self.handled.append(checked)

    def documents(self) -> DataFrame:
        """Concatenate each snapshot's pages into one JSON array, for export as a single file."""
        pages = F.sort_array(F.collect_list(F.struct("page", "body"))).body
        records = F.array_join(
            F.transform(pages, lambda body: F.btrim(body, F.lit("[]"))), ","
        )
        snapshots = self.parts.read_existing().groupBy(
            "object_key", *FEED_KEY, "last_modified"
        )
        return snapshots.agg(F.format_string("[%s]", records).alias("body"))

    def _store(self, valid_responses: DataFrame) -> None:
        parts = latest_page_responses(valid_responses).select(
            snapshot_key(F.col("requested_at")),
            F.col("requested_at").alias("last_modified"),
            "*",
        )
        stored = self.parts.read().selectExpr(*PART_KEYS, "response_id AS stored_id")
        parts_to_upsert = enrich_by_key(parts, stored, PART_KEYS).filter(
            "stored_id IS NULL OR response_id > stored_id"
        )
        if not (self.parts.exists() and parts_to_upsert.isEmpty()):
            self.parts.upsert(parts_to_upsert)

    def _quarantine(self, rejected: DataFrame) -> None:
        new_rejections = rejected.distinct().join(
            self.rejected.read(), "response_id", "left_anti"
        )
        if not (self.rejected.exists() and new_rejections.isEmpty()):
            self.rejected.append(new_rejections)


def upsert_snapshots(existing: DataFrame, ingested: DataFrame) -> DataFrame:
    """Merge existing and ingested snapshots by ``object_key``, preferring the ingested ones."""
    unmatched = existing.join(ingested, "object_key", "left_anti")
    return unmatched.unionByName(ingested.select(*existing.columns))


def read_snapshots(
    spark: SparkSession, data_dir: str, ingested: str | None
) -> DataFrame:
    """Read snapshots from the input table, merged with those in the ``ingested`` store if given."""
    existing = read_input(
        spark, data_dir, "snapshot_files", optional=ingested is not None
    )
    return (
        upsert_snapshots(existing, SnapshotStore(spark, ingested).documents())
        if ingested
        else existing
    )


def read_snapshot_parts(
    spark: SparkSession, data_dir: str, ingested: str | None
) -> DataFrame:
    """Like ``read_snapshots``, but keep ingested snapshots of any size as one row per page."""
    existing = read_input(
        spark, data_dir, "snapshot_files", optional=ingested is not None
    )
    if ingested is None:
        return existing
    return upsert_snapshots(
        existing, SnapshotStore(spark, ingested).parts.read_existing()
    )


def latest_page_responses(valid_responses: DataFrame) -> DataFrame:
    """Deduplicate valid responses, keeping the latest for each fetch and page."""
    return latest_per_key(
        truncate_requested_at(valid_responses), [*FETCH_KEY, "page"], ["response_id"]
    )


def ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    since: str | datetime | None = None,
) -> DataFrame:
    """Ingest API responses as validated, timestamp-named snapshots and return their records."""
    store = SnapshotStore(spark, target or new_scratch_path(spark, "snapshots"))
    store.ingest(read_input(spark, data_dir, "api_responses"), since)
    return explode_snapshot_records(store.parts.read().select("object_key", "body"))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each API response is valid for ingestion, or else its rejection reason."""
    checked = check_responses(read_input(spark, data_dir, "api_responses"))
    return checked.select("response_id", *FEED_KEY, "verdict", "n_records").distinct()


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches with no valid pages, or fewer than the page count reported by the API."""
    checked = truncate_requested_at(
        check_responses(read_input(spark, data_dir, "api_responses"))
    )
    valid_page_stats = F.when(
        F.expr(VALID_RESPONSE_FILTER),
        F.struct("response_id", "expected_pages", "n_records"),
    )
    pages = checked.groupBy(*FETCH_KEY, "page").agg(
        F.max(valid_page_stats).alias("counted")
    )
    fetches = pages.groupBy(*FETCH_KEY).agg(
        F.max("counted.expected_pages").alias("expected_pages"),
        F.count("counted").alias("n_pages"),
        F.expr("sum(coalesce(counted.n_records, 0)) AS n_records"),
    )
    return fetches.filter("n_pages = 0 OR n_pages < expected_pages")
