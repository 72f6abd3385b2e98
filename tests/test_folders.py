"""Tests for jobs that incrementally update a folder of plain files."""

import json
from pathlib import Path

from statmill.plans.exports import export_mirror
from statmill.plans.indicators.folder import append_snapshot_files
from tests.builders import as_multiset, download, md5, page, response

SNAPSHOT_KEY_TEMPLATE = "population_data/XAA/population_data_2025040{}_000000.json"


def add_listing_run(inputs, page_id: int, files: dict[str, bytes]) -> str:
    downloads = [
        download(10 * page_id + i, page_id, *file)
        for i, file in enumerate(files.items())
    ]
    return inputs.add(listing_pages=[page(page_id, list(files))], downloads=downloads)


def test_export_updates_existing_folder_incrementally(spark, inputs, target, tmp_path):
    paths = {"target": target, "folder": str(tmp_path / "files")}
    export_mirror(
        spark,
        add_listing_run(inputs, 1, dict.fromkeys(["a.txt", "b.txt", "c.txt"], b"1")),
        **paths
    )
    rerun = export_mirror(
        spark, add_listing_run(inputs, 2, {"a.txt": b"1", "b.txt": b"22"}), **paths
    )
    assert as_multiset(rerun.select("object_key", "status", "size")) == as_multiset(
        [
            ("d/a.txt", "unchanged", 1),
            ("d/b.txt", "written", 2),
            ("d/c.txt", "pending_removal", None),
        ]
    )


def test_appends_each_snapshot_once_and_preserves_raw_values(spark, inputs, target):
    pages = [
        response(2, {2017: None}, page_no=2),
        response(1, {2018: 1.0, "2013Q1": 'a "b"'}),
    ]
    append_snapshot_files(
        spark, inputs.add(api_responses=[*pages, *pages]), folder=target
    )
    first_path = Path(target, SNAPSHOT_KEY_TEMPLATE.format(1))
    values = [("2018", 1.0), ("2013Q1", 'a "b"'), ("2017", None)]
    records = [
        {"year": year, "value": value, "country": "Exampleland"}
        for year, value in values
    ]
    assert first_path.read_text() == json.dumps(records, indent=2)

    mtime_before = first_path.stat().st_mtime_ns
    inputs.add(api_responses=[response(3, {2018: 2}, at=1), response(4, {}, at=2)])
    appended = append_snapshot_files(spark, inputs.dir, folder=target)
    assert as_multiset(appended) == as_multiset(
        [(SNAPSHOT_KEY_TEMPLATE.format(2), "written", None)]
    )
    assert first_path.stat().st_mtime_ns == mtime_before
