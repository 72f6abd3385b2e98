"""Tests for jobs that read a folder of published files instead of input tables."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from statmill.errors import MissingInputError
from statmill.plans.imports import import_observations, import_store
from statmill.plans.mirror.inventory import mirror_audit
from statmill.plans.reports.headline import report_from_files, run_reports
from tests.builders import as_multiset, data_file, manifest

DATA_FILE = "d/ab.data.0.Current"
SNAPSHOT_PREFIX = "population_data/XAA"
REPORTS = [
    ("series", "PRS30006032", 2018, "Q01", 1.9, 20, None, None),
    ("best_year", "PRS30006032", 2018, None, 1.9, None, None, None),
    ("stats", None, None, None, None, None, 20.0, None),
]


@pytest.fixture
def published(tmp_path) -> str:
    content = data_file(("PRS30006032   ", 2018, "Q01", "   1.9"))
    files = {
        DATA_FILE: content,
        "d/_stray.txt": b"",
        "d/sync_state.json": manifest({"ab.data.0.Current": content})[2].encode(),
    }
    # The snapshot with the earlier filename timestamp gets the later mtime.
    for timestamp, value in [("20250102_000000", 10), ("20250101_000000", 20)]:
        body = json.dumps([{"year": "2018", "value": value}], indent=2)
        files[f"{SNAPSHOT_PREFIX}/population_data_{timestamp}.json"] = body.encode()

    for offset_seconds, (key, content) in enumerate(files.items()):
        path = tmp_path / "published" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (86400 + offset_seconds, 86400 + offset_seconds))
    return str(tmp_path / "published")


def test_builds_reports_directly_from_files(spark, published):
    reports = report_from_files(
        spark, published, data_files=DATA_FILE, snapshot_folder=SNAPSHOT_PREFIX
    )
    assert as_multiset(reports) == as_multiset(REPORTS)


def test_import_is_idempotent(spark, published, inputs):
    releases = []
    for _ in range(2):
        import_store(spark, inputs.dir, folder=published)
        releases += import_observations(
            spark, inputs.dir, files=f"{published}/*/*.Current"
        ).collect()

    assert [row[1:] for row in releases] == [(datetime(1970, 1, 2), 1)]
    assert as_multiset(run_reports(spark, inputs.dir)) == as_multiset(REPORTS)
    problems = mirror_audit(spark, inputs.dir).select("object_key", "problem")
    assert as_multiset(problems) == as_multiset([("d/_stray.txt", "stray")])


def test_reports_fail_when_latest_snapshot_is_malformed(spark, published):
    # The JSON is intentionally truncated.
    Path(published, SNAPSHOT_PREFIX, "population_data_20250103_000000.json").write_text(
        '[{"year": "20'
    )
    with pytest.raises(MissingInputError, match="unreadable"):
        report_from_files(
            spark, published, data_files=DATA_FILE, snapshot_folder=SNAPSHOT_PREFIX
        )


def test_republished_file_is_imported_as_new_release(spark, published, inputs):
    path = Path(published, DATA_FILE)
    import_observations(spark, inputs.dir, files=str(path))
    path.write_bytes(data_file(("S", 2019, "Q01", 1), ("S", 2019, "Q02", 2)))
    assert as_multiset(
        import_observations(spark, inputs.dir, files=str(path)).select("n_rows")
    ) == as_multiset([(2,)])
