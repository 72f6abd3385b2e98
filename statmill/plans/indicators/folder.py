"""Read and write snapshots as a folder of plain JSON files, as used by ``report_from_files``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.text import utf8_text
from statmill.functions.times import time_literal
from statmill.plans.indicators.ingest import SnapshotStore
from statmill.sources.folders import WRITE_STATUS, FileFolder
from statmill.sources.inputs import read_input
from statmill.sources.responses import format_indented_records
from statmill.sources.snapshots import parse_raw_records, cast_record_fields
from statmill.storage.scratch import broadcast_if_small, materialize
from statmill.storage.tables import LogTable


def append_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str,
    before: str | datetime | None = None,
) -> DataFrame:
    """Write each new fetch to a snapshot folder as a timestamp-named JSON file.

    Other files are not modified, and a snapshot is rewritten only if a retry or a late-arriving
    page has changed it. Rejected responses are recorded in the folder's state. If ``before`` is
    set, requests made at or after that time are deferred to a later run. Returns the ``status`` of
    each write.
    """
    snapshot_folder = FileFolder(spark, folder)
    store = SnapshotStore(spark, snapshot_folder.state)
    published = LogTable(
        spark, f"{snapshot_folder.state}/published_responses", "response_id bigint"
    )
    responses = read_input(spark, data_dir, "api_responses")
    if before:
        responses = responses.filter(F.col("requested_at") < time_literal(before))
    store.ingest(responses)

    pages = store.parts.read().select("object_key", "page", "response_id")
    unpublished = pages.join(published.read(), "response_id", "left_anti").select(
        "object_key"
    )
    pending_pages = materialize(pages.join(unpublished, "object_key", "left_semi"))
    write_results = snapshot_folder.write(_build_documents(responses, pending_pages))
    if not pending_pages.isEmpty():
        published.append(
            pending_pages.join(write_results.filter("error IS NULL"), "object_key")
        )
    return write_results.selectExpr("object_key", f"{WRITE_STATUS} AS status", "error")


def read_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's records with a 1-based ``position``. Files with none get position 0."""
    snapshot_folder = FileFolder(spark, folder)
    bodies = snapshot_folder.read(snapshot_folder.files()).withColumn(
        "body", utf8_text(F.col("content"))
    )
    records = bodies.select(
        "object_key", F.posexplode_outer(parse_raw_records()).alias("index", "raw")
    )
    position = F.expr("coalesce(index + 1, 0) AS position")
    return records.select(
        "object_key",
        position,
        *cast_record_fields("raw.year", "raw.value", "raw.country"),
    )


def _build_documents(responses: DataFrame, pages: DataFrame) -> DataFrame:
    page_responses = responses.select("response_id", "body").join(
        broadcast_if_small(pages), "response_id"
    )
    json_fragments = page_responses.select(
        "object_key", "page", format_indented_records("body").alias("text")
    ).distinct()
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("page", "text"))).text, ",\n"
    )
    content = F.encode(F.concat(F.lit("[\n"), text, F.lit("\n]")), "UTF-8")
    return json_fragments.groupBy("object_key").agg(content.alias("content"))
