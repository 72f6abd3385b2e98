"""Fetch a DataFrame of URLs in parallel on the executors."""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import unquote
from urllib.request import Request, urlopen
from urllib.response import addinfourl

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill.functions.objects import is_safe_key
from statmill.sources.files import BATCH_BYTES
from statmill.storage.scratch import materialize, materialize_with_metric
from statmill.storage.tables import LogTable

FETCH_RESULT_SCHEMA = (
    "fetched_at timestamp_ntz, http_status int, content binary, error string"
)
FETCH_RESULT_TYPES = {
    "fetched_at": pa.timestamp("us"),
    "http_status": pa.int32(),
    "content": pa.binary(),
    "error": pa.string(),
}
# HTTP status codes for rate limiting and transient server errors.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
REQUESTS_PER_CHUNK = 20_000
WEB_SCHEMES = ("http", "https", "ftp")


def open_source(request: Request, timeout: float):
    """Open a web URL, or a file on a PyArrow-supported filesystem (local, HDFS or object store)."""
    if request.type in WEB_SCHEMES:
        return urlopen(request, timeout=timeout)
    scheme = "s3" if request.type == "s3a" else request.type
    filesystem, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{request.host or ''}/")
    file = filesystem.open_input_file(root.rstrip("/") + unquote(request.selector))
    return addinfourl(file, {}, request.full_url, HTTPStatus.OK)


@dataclass(frozen=True)
class Client:
    """Client for remote sources, with retry, timeout and concurrency settings.

    ``contact`` is sent in the User-Agent header, because publishers block bots that provide no
    contact details. ``connections`` limits the number of concurrent requests per host, regardless
    of cluster size.
    """

    contact: str
    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 30.0
    backoff_seconds: float = 1.0
    open_url: Callable = open_source

    def get(self, url: str | None) -> dict:
        """Fetch a URL and return the result, retrying transient errors with exponential backoff."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            result, is_retryable = self._request(url)
            if not is_retryable:
                break
        return {"fetched_at": datetime.now(UTC), **result}

    def _request(self, url: str | None) -> tuple[dict, bool]:
        if url is None:
            return {"error": "no safe URL"}, False
        try:
            request = Request(url, headers={"User-Agent": f"statmill ({self.contact})"})
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                status = response.status or HTTPStatus.OK
                return {"http_status": status, "content": response.read()}, False
        except HTTPError as error:
            return {
                "http_status": error.code,
                "error": str(error),
            }, error.code in RETRYABLE_STATUSES
        except (OSError, HTTPException, ValueError) as error:
            cause = getattr(error, "reason", error)
            return {"error": str(error)}, isinstance(
                cause, (ConnectionError, TimeoutError, HTTPException)
            )


def safe_join_url(base_url: str, path: Column) -> Column:
    """URL-encode a relative path and append it to ``base_url``; null if it would escape the base."""
    encoded = F.replace(
        F.replace(F.url_encode(path), F.lit("+"), F.lit("%20")),
        F.lit("%2F"),
        F.lit("/"),
    )
    is_safe = is_safe_key(F.regexp_replace(path, r"/\z", ""))
    return F.when(is_safe, F.concat(F.lit(base_url.rstrip("/") + "/"), encoded))


def fetch_contents(requests: DataFrame, client: Client) -> DataFrame:
    """Fetch each row's ``url``, adding ``fetched_at``, ``http_status``, ``content`` and ``error``.

    A failed request is recorded in its row and does not fail the job. Every action on the result
    repeats the requests, so write it to a table first.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, url in enumerate(batch["url"].to_pylist(), start=1):
                results.append(client.get(url))
                buffered_bytes += len(results[-1].get("content", b""))
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    output_batch = batch.slice(end - len(results), len(results))
                    for name, data_type in FETCH_RESULT_TYPES.items():
                        values = pa.array(
                            [result.get(name) for result in results], data_type
                        )
                        output_batch = output_batch.append_column(name, values)
                    yield output_batch
                    results, buffered_bytes = [], 0

    schema = StructType([*requests.schema, *StructType.fromDDL(FETCH_RESULT_SCHEMA)])
    # Hash each host to a contiguous range of partitions to spread hosts across the cluster.
    n_partitions = max(
        client.connections, requests.sparkSession.sparkContext.defaultParallelism
    )
    host_offset = F.pmod(
        F.hash(F.try_parse_url("url", F.lit("HOST"))), F.lit(n_partitions)
    )
    slot = F.pmod(F.hash("url"), F.lit(client.connections))
    return requests.repartitionById(n_partitions, host_offset + slot).mapInArrow(
        fetch_partition, schema
    )


def fetch_missing(
    requests: DataFrame, client: Client, path: str, chunk_size: int = REQUESTS_PER_CHUNK
) -> DataFrame:
    """Fetch the URLs not yet in the table at ``path``, about ``chunk_size`` per commit.

    Returns all rows of the table. An interruption loses at most the chunk in progress.
    """
    schema = StructType(
        [*requests.schema, *StructType.fromDDL(FETCH_RESULT_SCHEMA)]
    ).toNullable()
    fetch_log = LogTable(requests.sparkSession, path, schema)
    url = F.coalesce("url", F.lit(""))
    fetched_urls = fetch_log.read().select(url.alias("done"))
    pending, n_pending = materialize_with_metric(
        requests.join(fetched_urls, url == F.col("done"), "left_anti"), F.count("*")
    )
    n_chunks = math.ceil(n_pending / chunk_size)
    pending = pending.withColumn("_chunk", F.pmod(F.xxhash64(url), F.lit(n_chunks)))
    if n_chunks > 1:
        # Sort so that each chunk reads only its own requests instead of scanning all of them.
        pending = materialize(pending.sort("_chunk"))
    for chunk_id in range(n_chunks):
        fetch_log.append(
            fetch_contents(pending.filter(F.col("_chunk") == chunk_id), client)
        )
    return fetch_log.read()


def fetch_in_chunks(
    requests: DataFrame,
    client: Client,
    target: str,
    chunk_size: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Fetch all requests into a new table under ``target``, about ``chunk_size`` per commit.

    If the previous run was interrupted, resume it and skip the URLs it already fetched.
    """
    spark = requests.sparkSession
    completed_runs = LogTable(spark, f"{target}/finished_passes")
    path = f"{target}/fetches/{len(completed_runs.commits()) + 1}"
    fetched = fetch_missing(requests, client, path, chunk_size)
    completed_runs.append(
        spark.range(0, 1, 1, 1).select(F.current_timestamp().alias("finished_at"))
    )
    return fetched
