"""Input table schemas and I/O. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statmill.errors import MissingInputError
from statmill.storage import filesystem
from statmill.storage.tables import create_empty_df

SCHEMAS = {
    # Raw rows from the publisher's large data files, split on tabs and not cleaned.
    "observations": """
        series_id string, year string, period string, value string, footnote_codes string,
        file_name string, released_at timestamp_ntz""",
    # Raw rows from later releases, as delivered.
    "observation_updates": """
        series_id string, year string, period string, value string, footnote_codes string,
        released_at timestamp_ntz, received_at timestamp_ntz""",
    # The publisher's catalog, one row per series.
    "series_catalog": """
        series_id string, sector_code string, measure_code string, duration_code string,
        seasonal string, country_code string, base_year int, begin_year int, end_year int,
        replaced_by string, title string""",
    # One row per code used in the catalog.
    "code_lists": "code string, kind string, label string, parent_code string",
    # One row per request for a directory's index page.
    "listing_pages": """
        page_id bigint, directory string, fetched_at timestamp_ntz, http_status int, html string""",
    # One row per attempt to fetch a listed file. Rows with the same download_id are duplicates.
    "downloads": """
        download_id bigint, page_id bigint, directory string, name string,
        fetched_at timestamp_ntz, http_status int, content binary""",
    # The mirror before its first sync, one row per object.
    "store_objects": "object_key string, etag string, last_modified timestamp_ntz, content binary",
    # The JSON manifest of each directory before its first sync.
    "sync_states": "directory string, saved_at timestamp_ntz, body string",
    # One row per request to the indicator API. Rows with the same response_id are duplicates.
    "api_responses": """
        response_id bigint, indicator string, country_code string, start_year int, end_year int,
        page int, requested_at timestamp_ntz, http_status int, body string""",
    # One row per JSON snapshot stored by an earlier ingestion run.
    "snapshot_files": """
        object_key string, indicator string, country_code string, last_modified timestamp_ntz,
        body string""",
    # One row per delivery of an object store notification.
    "queue_messages": """
        message_id bigint, event_name string, object_key string, sent_at timestamp_ntz,
        received_at timestamp_ntz""",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, *, optional: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    A missing table raises ``MissingInputError``, or is read as empty if it is ``optional``.
    """
    path = input_path(data_dir, name)
    if filesystem.exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if optional:
        return create_empty_df(spark, SCHEMAS[name])
    raise MissingInputError(f"The input table {name} is missing: nothing is at {path}.")


def append_input(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to an input table stored as a directory, creating it if needed."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df.select(*schema.names).to(schema).write.mode("append").parquet(
        input_path(data_dir, name)
    )
