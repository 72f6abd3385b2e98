"""Builders for small test input tables. All names, values and addresses are synthetic."""

import hashlib
import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from statmill.sources.inputs import SCHEMAS, input_path

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Inputs:
    """A data directory with one subdirectory per table, so that files can be appended."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    def add(self, **tables: list[tuple]) -> str:
        """Append one Parquet file to each named table, and return the data directory."""
        for name, rows in tables.items():
            fields = [field.split() for field in SCHEMAS[name].split(",")]
            schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in fields})
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            folder = Path(input_path(self.dir, name))
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table, folder / f"part-{len(list(folder.iterdir()))}.parquet"
            )
        return self.dir


def as_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def day(offset: float) -> datetime:
    return datetime(2025, 4, 1) + timedelta(days=offset)


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def observation(
    series_id, year, period, value, released=0, file_name="f", footnotes=None
) -> tuple:
    raw_fields = [None if field is None else str(field) for field in (year, value)]
    return (
        series_id,
        raw_fields[0],
        period,
        raw_fields[1],
        footnotes,
        file_name,
        day(released),
    )


def series_observations(series_id: str, first_year: int, values: list) -> list[tuple]:
    """Build one observation per quarter, starting in ``first_year``. ``None`` skips a quarter."""
    return [
        observation(series_id, first_year + i // 4, f"Q0{i % 4 + 1}", value)
        for i, value in enumerate(values)
        if value is not None
    ]


def update(series_id, year, period, value, released, received=None) -> tuple:
    raw_fields = observation(series_id, year, period, value)[:5]
    return *raw_fields, day(released), day(released if received is None else received)


def catalog_entry(
    series_id, duration="3", seasonal="U", sector="1", country="XAA", successor=None
):
    return (
        series_id,
        sector,
        "41",
        duration,
        seasonal,
        country,
        None,
        None,
        None,
        successor,
        None,
    )


def listing_html(names: list[str]) -> str:
    entries = "".join(
        f' 5/8/2025  8:30 AM   3 <A HREF="/d/{n}">{n}</A><br>' for n in names
    )
    return f'<html><pre><A HREF="/">[To Parent Directory]</A><br><br>{entries}</pre></html>'


def page(page_id, names, directory="d/", at=None, status=200) -> tuple:
    return (
        page_id,
        directory,
        day(page_id if at is None else at),
        status,
        listing_html(names),
    )


def download(
    download_id, page_id, name, content, directory="d/", at=None, status=200
) -> tuple:
    fetched_at = day(page_id if at is None else at)
    return download_id, page_id, directory, name, fetched_at, status, content


def stored_object(object_key: str, content: bytes, etag: str | None = None) -> tuple:
    return object_key, f'"{etag or md5(content)}"', day(-1), content


def manifest(files: dict[str, bytes], directory: str = "d/") -> tuple:
    entries = {
        name: {"hash": md5(content), "size": "1", "last_modified": "1/2/2024 3:04 PM"}
        for name, content in files.items()
    }
    return directory, day(-1), json.dumps({"files": entries})


def data_file(*rows: tuple) -> bytes:
    lines = [
        "series_id   \tyear\tperiod\t   value",
        *("\t".join(map(str, row)) for row in rows),
    ]
    return "\n".join(lines).encode()


def response_body(values_by_year: dict, pages: int = 1) -> str:
    records = [
        {"date": str(year), "value": value, "country": {"value": "Exampleland"}}
        for year, value in values_by_year.items()
    ]
    return json.dumps([{"pages": pages}, records])


def response(response_id, body, page_no=1, at=0, status=200, country="XAA") -> tuple:
    text = response_body(body) if isinstance(body, dict) else body
    return (
        response_id,
        "population",
        country,
        2013,
        2018,
        page_no,
        day(at),
        status,
        text,
    )


def snapshot(object_key, body, at=0, country="XAA") -> tuple:
    if isinstance(body, dict):
        body = json.dumps(
            [{"year": str(y), "value": v} for y, v in body.items()], indent=2
        )
    return object_key, "population", country, day(at), body


def message(message_id, object_key, event="created", at=0) -> tuple:
    return message_id, event, object_key, day(0), day(at)
