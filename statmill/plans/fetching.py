"""Jobs that fetch from the remote sources. All other jobs read the data that these have stored."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.objects import file_key
from statmill.functions.text import utf8_text
from statmill.functions.times import time_literal
from statmill.plans.reports.defaults import END_YEAR, START_YEAR
from statmill.sources.inputs import append_input, read_input
from statmill.sources.listings import MIRRORED_SUFFIXES, get_current_entries
from statmill.sources.remote import (
    REQUESTS_PER_CHUNK,
    Client,
    fetch_in_chunks,
    fetch_missing,
    safe_join_url,
)
from statmill.sources.responses import (
    VALID_RESPONSE_FILTER,
    YEAR_RANGE_QUERY,
    check_responses,
)
from statmill.sources.snapshots import FEED_KEY
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import LogTable

API_REQUEST_KEYS = [*FEED_KEY, "start_year", "end_year", "page"]
# Endpoint path for a country's indicator, relative to the API base URL.
FEED_PATH = "country/%s/indicator/%s"


def build_file_requests(
    pages: DataFrame, files_url: str, suffixes: Sequence[str]
) -> DataFrame:
    """Build a ``url`` for each file matching ``suffixes`` on each directory's latest listing page.

    The URL is built from the file name rather than the link, so a listing page cannot redirect the
    job to another location.
    """
    entries = get_current_entries(pages, suffixes).select(
        "page_id", "directory", "name"
    )
    return entries.withColumn("url", safe_join_url(files_url, file_key()))


def build_api_requests(request_params: DataFrame, api_url: str) -> DataFrame:
    """Deduplicate the requested API pages and build a ``url`` for each."""
    endpoint = safe_join_url(
        api_url, F.format_string(FEED_PATH, "country_code", "indicator")
    )
    query = F.format_string(
        f"?{YEAR_RANGE_QUERY}&page=%d", "start_year", "end_year", "page"
    )
    return (
        request_params.select(*API_REQUEST_KEYS)
        .distinct()
        .withColumn("url", F.concat(endpoint, query))
    )


def fetch_remote_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    contact: str,
    files_url: str,
    api_url: str,
    target: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
    connections: int = Client.connections,
    chunk_size: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Refetch the listed files and all logged API pages, and store the responses.

    Returns one row per request, with the response size and MD5 hash, or the error if it failed.
    An interrupted run resumes after its last completed chunk.
    """
    target = target or new_scratch_path(spark, "fetches")
    files = build_file_requests(
        read_input(spark, data_dir, "listing_pages"), files_url, suffixes
    )
    pages = build_api_requests(read_input(spark, data_dir, "api_responses"), api_url)
    requests = files.selectExpr(
        "'file' AS kind", "directory || name AS resource", "url"
    ).union(pages.selectExpr("'api'", "indicator || '/' || country_code", "url"))
    return fetch_in_chunks(
        requests, Client(contact, connections), target, chunk_size
    ).selectExpr(
        *requests.columns,
        "http_status",
        "bigint(octet_length(content)) AS size",
        "md5(content) AS hash",
        "error",
    )


def collect_files(
    spark: SparkSession,
    data_dir: str,
    *,
    contact: str,
    files_url: str,
    directories: Sequence[str] = (),
    target: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
    connections: int = Client.connections,
    chunk_size: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Fetch listing pages and their matching files into ``listing_pages`` and ``downloads``.

    Covers all logged directories plus ``directories``, which must end in a slash. Returns the
    result of each download. If ``target`` is set, an interrupted run resumes after its last
    completed chunk.
    """
    client = Client(contact, connections)
    logged_pages = read_input(spark, data_dir, "listing_pages", optional=True)
    logged_downloads = read_input(spark, data_dir, "downloads", optional=True)
    run_dir = _run_folder(target, "page_id", logged_pages)

    existing_dirs = logged_pages.select("directory")
    new_dirs = spark.createDataFrame(
        [(directory,) for directory in directories], existing_dirs.schema
    )
    page_requests = (
        existing_dirs.union(new_dirs)
        .distinct()
        .withColumn("url", safe_join_url(files_url, F.col("directory")))
    )
    fetched_pages = LogTable(spark, f"{run_dir}/pages", "page_id bigint")
    page_id = _generate_ids(
        "page_id", logged_pages, logged_downloads, fetched_pages.read()
    )
    page_requests = materialize(page_requests.withColumn("page_id", page_id))

    pages = fetch_missing(page_requests, client, fetched_pages.path, chunk_size)
    pages = pages.withColumn("html", utf8_text(F.col("content"))).drop("content")
    file_requests = build_file_requests(pages, files_url, suffixes)
    downloads = fetch_missing(file_requests, client, f"{run_dir}/files", chunk_size)

    # Append the pages last so that a sync never reads a page without its downloads.
    download_id = _generate_ids("download_id", logged_downloads)
    append_input(
        downloads.withColumn("download_id", download_id), data_dir, "downloads"
    )
    append_input(pages, data_dir, "listing_pages")
    return downloads.select("page_id", "directory", "name", "http_status", "error")


def collect_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    contact: str,
    api_url: str,
    feeds: Sequence[str] = (),
    target: str | None = None,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    connections: int = Client.connections,
    chunk_size: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Fetch all pages of each feed for a year range and append them to ``api_responses``.

    Covers all logged feeds plus ``feeds``, given as ``indicator/country_code``. Returns the
    validation result of each response. If ``target`` is set, an interrupted run for the same year
    range resumes after its last completed chunk.
    """
    client = Client(contact, connections)
    requested_at = time_literal(datetime.now(UTC))
    logged_responses = read_input(spark, data_dir, "api_responses", optional=True)
    run_dir = f"{_run_folder(target, 'response_id', logged_responses)}/{start_year}-{end_year}"

    def fetch_pages(request_params: DataFrame, step: str) -> DataFrame:
        fetched = fetch_missing(
            build_api_requests(request_params, api_url),
            client,
            f"{run_dir}/{step}",
            chunk_size,
        )
        log_columns = {
            "requested_at": requested_at,
            "body": utf8_text(F.col("content")),
        }
        return fetched.withColumns(log_columns).drop("content")

    existing_feeds = logged_responses.select(*FEED_KEY)
    new_feeds = spark.createDataFrame(
        [feed.rsplit("/", 1) for feed in feeds], existing_feeds.schema
    )
    first_page_params = {
        "start_year": F.lit(start_year),
        "end_year": F.lit(end_year),
        "page": F.lit(1),
    }
    first_pages = fetch_pages(
        existing_feeds.union(new_feeds).withColumns(first_page_params), "first_pages"
    )
    paginated = check_responses(first_pages).filter(
        f"{VALID_RESPONSE_FILTER} AND expected_pages > 1"
    )
    page_numbers = F.explode(F.sequence(F.lit(2), "expected_pages"))
    remaining_pages = fetch_pages(
        paginated.withColumn("page", page_numbers), "further_pages"
    )

    responses = first_pages.unionByName(remaining_pages)
    response_id = _generate_ids("response_id", logged_responses)
    append_input(
        responses.withColumn("response_id", response_id), data_dir, "api_responses"
    )
    return check_responses(responses).select(
        *API_REQUEST_KEYS, "http_status", "verdict", "error"
    )


def _run_folder(target: str | None, id_column: str, log_df: DataFrame) -> str:
    """Return the staging path for a run's responses. It changes once they are added to the log."""
    target = target or new_scratch_path(log_df.sparkSession, "fetches")
    return f"{target}/after-{id_column}-{_max_id(id_column, log_df)}"


def _generate_ids(id_column: str, *dfs: DataFrame) -> Column:
    """Generate unique IDs greater than the maximum ``id_column`` value across ``dfs``."""
    return (
        F.monotonically_increasing_id() + max(_max_id(id_column, df) for df in dfs) + 1
    )


def _max_id(id_column: str, df: DataFrame) -> int:
    return df.agg(F.max(id_column)).first()[0] or 0
