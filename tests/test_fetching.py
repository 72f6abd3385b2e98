"""Tests for fetching, using a fake site that runs on the executors. No network calls are made."""

import io
import sys
from functools import partial
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from statmill.plans import fetching
from statmill.plans.reports.daily import daily_refresh
from statmill.sources.inputs import read_input
from statmill.sources.remote import Client, fetch_contents, fetch_in_chunks
from tests.builders import (
    as_multiset,
    data_file,
    listing_html,
    md5,
    page,
    response,
    response_body,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTACT = "nobody@example.org"
FILES = "https://files.example/pub"
API = "https://api.example/v2"
FEED_URL = f"{API}/country/XAA/indicator/population?format=json&date=2013:2018"


class FakeSite:
    """Serve each URL's responses in order: a body, an HTTP status, or ``None`` for a timeout."""

    def __init__(self, responses: dict[str, list]):
        self.answers = responses

    def __call__(self, request, timeout):
        url = request.full_url
        remaining = self.answers.get(url, [404])
        resp = remaining.pop(0) if len(remaining) > 1 else remaining[0]
        if CONTACT not in request.get_header("User-agent"):
            resp = 403
        if resp is None:
            raise URLError(TimeoutError("timed out"))
        if isinstance(resp, int):
            raise HTTPError(url, resp, "refused", {}, None)
        return addinfourl(io.BytesIO(resp), {}, url, 200)


@pytest.fixture
def serve(monkeypatch):
    def patch_client(responses: dict[str, bytes]) -> None:
        site = FakeSite({url: [content] for url, content in responses.items()})
        monkeypatch.setattr(fetching, "Client", partial(Client, open_url=site))

    return patch_client


def test_retries_transient_errors_and_records_permanent_failures(spark):
    responses = {
        "x:ok": [b"a"],
        "x:busy": [503, None, b"b"],
        "x:gone": [404, b"c"],
        "x:dead": [None],
    }
    client = Client(
        CONTACT, connections=2, backoff_seconds=0, open_url=FakeSite(responses)
    )
    urls = spark.createDataFrame(
        [(url,) for url in [*responses, "no url", None]], "url string"
    )
    fetched = fetch_contents(urls, client).selectExpr(
        "url", "http_status", "content", "error IS NULL"
    )
    assert as_multiset(fetched) == as_multiset(
        [
            ("x:ok", 200, b"a", True),
            ("x:busy", 200, b"b", True),
            ("x:gone", 404, None, False),
            ("x:dead", None, None, False),
            ("no url", None, None, False),
            (None, None, None, False),
        ]
    )


def test_each_listed_file_and_api_page_is_requested_once(spark, inputs, serve):
    serve({f"{FILES}/d/a%20%2B%C3%A9.txt": b"text", f"{FEED_URL}&page=2": b"[]"})
    inputs.add(
        listing_pages=[
            page(1, ["old.txt"]),
            page(2, ["a +é.txt", "gone.txt", "../up.txt", "b.csv"]),
        ],
        api_responses=[response(1, {}, page_no=2), response(2, {}, page_no=2, at=1)],
    )
    fetch_log = fetching.fetch_remote_sources(
        spark, inputs.dir, contact=CONTACT, files_url=FILES, api_url=API
    )
    assert as_multiset(
        fetch_log.select("kind", "resource", "http_status", "hash")
    ) == as_multiset(
        [
            ("file", "d/a +é.txt", 200, md5(b"text")),
            ("file", "d/gone.txt", 404, None),
            ("file", "d/../up.txt", None, None),
            ("api", "population/XAA", 200, md5(b"[]")),
        ]
    )


def test_builds_reports_end_to_end_from_empty_folder(spark, inputs, serve):
    serve(
        {
            f"{FILES}/d/": listing_html(["a.Current"]).encode(),
            f"{FILES}/d/a.Current": data_file(("PRS30006032", 2017, "Q01", 1.5)),
            f"{FEED_URL}&page=1": response_body({2018: 20}, pages=2).encode(),
            f"{FEED_URL}&page=2": response_body({2017: 10}, pages=2).encode(),
        }
    )
    fetching.collect_files(
        spark, inputs.dir, contact=CONTACT, files_url=FILES, directories=["d/", "e/"]
    )
    fetching.collect_files(spark, inputs.dir, contact=CONTACT, files_url=FILES)
    fetching.collect_indicators(
        spark, inputs.dir, contact=CONTACT, api_url=API, feeds=["population/XAA"]
    )

    assert (
        read_input(spark, inputs.dir, "listing_pages")
        .select("page_id")
        .distinct()
        .count()
        == 4
    )
    reports = {row.report: row for row in daily_refresh(spark, inputs.dir).collect()}
    assert (reports["series"].value, reports["series"].population) == (1.5, 10)
    assert reports["stats"].mean_population == 15


def test_resumed_fetch_reuses_completed_chunks(spark, target, fail_write):
    urls = [f"https://host{n % 3}.example/{n}" for n in range(20)]

    def fetch(body: bytes) -> set[bytes]:
        client = Client(CONTACT, open_url=FakeSite({url: [body] for url in urls}))
        requests = spark.createDataFrame([(url,) for url in urls], "url string")
        rows = fetch_in_chunks(requests, client, target, chunk_size=10).collect()
        assert sorted(row.url for row in rows) == sorted(urls)
        return {row.content for row in rows}

    fail_write("fetches/1", nth=2)
    with pytest.raises(RuntimeError, match="killed"):
        fetch(b"first")
    assert fetch(b"second") == {b"first", b"second"}
    assert fetch(b"third") == {b"third"}


def test_resumed_file_collection_reuses_listings_and_completed_downloads(
    spark, inputs, target, serve, fail_write
):
    names = [f"{n}.txt" for n in range(12)]

    def run_collection(body: bytes, directories: list[str]) -> None:
        pages = {
            f"{FILES}/{directory}": listing_html(names).encode()
            for directory in directories
        }
        serve(pages | {f"{url}{name}": body for url in pages for name in names})
        options = {"directories": directories, "target": target, "chunk_size": 9}
        fetching.collect_files(
            spark, inputs.dir, contact=CONTACT, files_url=FILES, **options
        )

    fail_write("files", nth=2)
    with pytest.raises(RuntimeError, match="killed"):
        run_collection(b"first", ["d/"])
    run_collection(b"second", ["d/", "e/"])

    pages = read_input(spark, inputs.dir, "listing_pages").collect()
    downloads = read_input(spark, inputs.dir, "downloads")
    assert len({row.page_id for row in pages}) == len(pages) == 2
    assert as_multiset(downloads.select("page_id", "directory", "name")) == as_multiset(
        [(row.page_id, row.directory, name) for row in pages for name in names]
    )
    assert {row.content for row in downloads.collect()} == {b"first", b"second"}


def test_resumed_indicator_collection_reuses_first_pages(
    spark, inputs, target, serve, fail_write
):
    def run_collection(body: str) -> None:
        serve({f"{FEED_URL}&page={page_no}": body.encode() for page_no in (1, 2)})
        fetching.collect_indicators(
            spark,
            inputs.dir,
            contact=CONTACT,
            api_url=API,
            feeds=["population/XAA"],
            target=target,
        )

    first_body, retry_body = (response_body({2018: value}, pages=2) for value in (1, 2))
    fail_write("further_pages")
    with pytest.raises(RuntimeError, match="killed"):
        run_collection(first_body)
    run_collection(retry_body)
    responses = read_input(spark, inputs.dir, "api_responses")
    assert as_multiset(responses.select("page", "body")) == as_multiset(
        [(1, first_body), (2, retry_body)]
    )


def test_client_supports_file_uris(tmp_path):
    (tmp_path / "a é.gz?page=1").write_bytes(b"as stored")
    client = Client(CONTACT)
    resp = client.get(f"{tmp_path.as_uri()}/a%20%C3%A9.gz?page=1")
    assert (resp["http_status"], resp["content"]) == (200, b"as stored")
    assert "error" in client.get(f"{tmp_path.as_uri()}/absent")
    assert "error" in client.get("nostore://bucket/a")
