import random

import pytest

from statmill.errors import MissingInputError
from statmill.plans.mirror.contents import reload_changed_files
from statmill.plans.mirror.daily_runs import sync_daily_runs
from statmill.plans.mirror.inventory import mirror_audit
from statmill.plans.mirror.manifests import merge_manifests
from statmill.plans.mirror.planning import change_summary, renamed_files
from statmill.plans.mirror.sync import Mirror, sync_mirror
from statmill.storage.tables import Table
from tests.builders import (
    as_multiset,
    data_file,
    day,
    download,
    get_file_mtimes,
    manifest,
    md5,
    page,
    stored_object,
)

OLD, NEW = b"old", b"new"

# Expected sync result per file: (action, mirrored content, content hashed in the manifest).
OUTCOMES = {
    "new.txt": ("added", NEW, NEW),
    "changed.txt": ("updated", NEW, NEW),
    "same.txt": ("unchanged", OLD, OLD),
    "adopted.txt": ("unchanged", OLD, OLD),
    "lost.txt": ("added", OLD, OLD),
    "empty.txt": ("skipped", OLD, OLD),
    "failed.txt": ("skipped", OLD, OLD),
    "../escape.txt": ("added", NEW, NEW),
    "gone.txt": ("deleted", None, None),
    "_stray.txt": (None, OLD, None),
}


@pytest.fixture
def source(inputs) -> str:
    listed = [
        name
        for name, (action, *_) in OUTCOMES.items()
        if action not in ("deleted", None)
    ]
    remote_files = {name: OUTCOMES[name][1] for name in listed} | {"empty.txt": b""}
    downloads = [
        download(10 + i, 2, name, content, status=404 if name == "failed.txt" else 200)
        for i, (name, content) in enumerate(remote_files.items())
    ]
    superseded = [
        download(1, 2, "new.txt", b"cut"),
        download(99, 1, "same.txt", b"older page"),
    ]
    tracked = ["changed.txt", "same.txt", "empty.txt", "failed.txt", "gone.txt"]
    return inputs.add(
        listing_pages=[page(1, ["same.txt"]), page(2, [*listed, "unwanted.csv"])],
        downloads=downloads * 2 + superseded,
        store_objects=[
            stored_object(f"d/{name}", OLD)
            for name in [*tracked, "adopted.txt", "_stray.txt"]
        ],
        sync_states=[manifest(dict.fromkeys([*tracked, "lost.txt"], OLD))],
    )


def read_mirror_state(spark, target) -> tuple[dict, dict]:
    mirror = Mirror(spark, target)
    objects = mirror.objects.read().collect()
    entries = mirror.manifests.read().collect()
    assert all(row.etag == f'"{md5(row.content)}"' for row in objects)
    contents = {row.object_key: row.content for row in objects}
    hashes = {row.directory + row.name: row.hash for row in entries}
    assert (len(contents), len(hashes)) == (len(objects), len(entries))
    return contents, hashes


def assert_synced(spark, target) -> None:
    contents = {
        f"d/{name}": content for name, (_, content, _) in OUTCOMES.items() if content
    }
    hashes = {
        f"d/{name}": md5(content)
        for name, (_, _, content) in OUTCOMES.items()
        if content
    }
    assert read_mirror_state(spark, target) == (contents, hashes)


def test_sync_applies_changes_and_is_idempotent(spark, source, target):
    changes = sync_mirror(spark, source, target=target)
    expected = [(name, action) for name, (action, *_) in OUTCOMES.items() if action]
    assert as_multiset(changes.select("name", "action")) == as_multiset(expected)
    assert_synced(spark, target)

    mtimes_before = get_file_mtimes(target)
    rerun = sync_mirror(spark, source, target=target)
    assert {row.action for row in rerun.collect()} == {"unchanged", "skipped"}
    assert get_file_mtimes(target) == mtimes_before


@pytest.mark.parametrize("failing_table", ["objects", "manifests"])
def test_failed_sync_leaves_manifests_unchanged_and_completes_on_retry(
    spark, source, target, fail_write, failing_table
):
    manifests_before = as_multiset(Mirror(spark, target).adopt(source).manifests.read())
    fail_write(failing_table)
    with pytest.raises(RuntimeError, match="killed"):
        sync_mirror(spark, source, target=target)
    assert as_multiset(Mirror(spark, target).manifests.read()) == manifests_before

    sync_mirror(spark, source, target=target)
    assert_synced(spark, target)
    all_writes = spark.read.parquet(f"{target}/objects/*")
    assert all_writes.filter("object_key = 'd/new.txt'").count() == 1


@pytest.mark.parametrize(
    "newest", [page(3, ["new.txt"], status=403), page(3, ["other.csv"])]
)
def test_sync_skips_directory_when_latest_listing_is_unusable(
    spark, source, inputs, target, newest
):
    Mirror(spark, target).adopt(source)
    mtimes_before = get_file_mtimes(target)
    assert sync_mirror(
        spark, inputs.add(listing_pages=[newest]), target=target
    ).isEmpty()
    assert get_file_mtimes(target) == mtimes_before


def test_audit_and_dry_run_read_synced_mirror(spark, source, target):
    with pytest.raises(MissingInputError):
        mirror_audit(spark, source, mirror=target)
    sync_mirror(spark, source, target=target)

    problems = mirror_audit(spark, source, mirror=target).select(
        "object_key", "problem"
    )
    assert as_multiset(problems) == as_multiset([("d/_stray.txt", "stray")])
    assert change_summary(spark, source, mirror=target).first()[2:5] == ([], [], [])


def test_sync_bootstraps_empty_mirror_with_any_suffix(spark, inputs, target):
    inputs.add(
        listing_pages=[page(1, ["a.csv"])], downloads=[download(1, 1, "a.csv", NEW)]
    )
    sync_mirror(spark, inputs.dir, target=target, suffixes=[""])
    assert read_mirror_state(spark, target) == ({"d/a.csv": NEW}, {"d/a.csv": md5(NEW)})


def test_merge_manifests_is_idempotent(spark, source, target):
    first_result = as_multiset(merge_manifests(spark, source, target=target))
    assert as_multiset(merge_manifests(spark, source, target=target)) == first_result


def test_reports_all_rename_candidates(spark, inputs):
    inputs.add(
        listing_pages=[page(1, ["b.txt", "c.txt", "kept.txt"])],
        downloads=[
            download(i, 1, name, OLD)
            for i, name in enumerate(["b.txt", "c.txt", "kept.txt"])
        ],
        sync_states=[
            manifest({"a.txt": OLD, "kept.txt": OLD}),
            manifest({"x.txt": OLD}, "other/"),
        ],
    )
    renames = renamed_files(spark, inputs.dir).select("old_name", "new_name")
    assert as_multiset(renames) == as_multiset([("a.txt", "b.txt"), ("a.txt", "c.txt")])


class RandomHistory:
    """Reference model that generates random directory runs and syncs them sequentially."""

    def __init__(self, inputs):
        self.inputs = inputs
        self.draw = random.Random(5)
        self.log = []
        self.directories = [f"d{i}/" for i in range(8)]
        self.names = [f"{i}.txt" for i in range(5)]
        self.contents = {
            d + n: OLD for d in self.directories for n in self.some_names()
        }
        tracked = {d: dict.fromkeys(self.some_names(), OLD) for d in self.directories}
        self.hashes = {d + n: md5(OLD) for d, files in tracked.items() for n in files}
        inputs.add(
            store_objects=[stored_object(*item) for item in self.contents.items()],
            sync_states=[
                manifest(files, directory) for directory, files in tracked.items()
            ],
        )

    def some_names(self) -> list[str]:
        return [name for name in self.names if self.draw.random() < 0.5]

    def add_runs(self, page_ids: range) -> None:
        pages, downloads = [], []
        for page_id in page_ids:
            directory, listed = self.draw.choice(self.directories), self.some_names()
            day_offset = page_id // 3 / 500
            status = self.draw.choice([200] * 5 + [503])
            remote_files = {
                name: self.draw.choice([OLD, OLD, NEW, b""]) for name in listed
            }
            pages.append(page(page_id, listed, directory, day_offset, status))
            for i, (name, content) in enumerate(remote_files.items()):
                downloads.append(
                    download(page_id * 10 + i, page_id, name, content, directory)
                )
            if status == 200 and listed:
                self.sync(page_id, directory, day(day_offset), remote_files)
        self.inputs.add(listing_pages=pages, downloads=downloads)

    def sync(self, page_id, directory, timestamp, remote_files) -> None:
        for name in self.names:
            key = directory + name
            content = remote_files.get(name)
            if content and self.contents.get(key) != content:
                action = "updated" if key in self.contents else "added"
                self.log.append(
                    (page_id, directory, timestamp, name, action, md5(content))
                )
            if content:
                self.contents[key], self.hashes[key] = content, md5(content)
            elif name not in remote_files and self.hashes.pop(key, None):
                self.contents.pop(key, None)
                self.log.append((page_id, directory, timestamp, name, "deleted", None))


@pytest.mark.parametrize("failing_table", ["objects", "manifests"])
def test_daily_runs_match_sequential_syncs_after_crash_recovery(
    spark, inputs, target, fail_write, failing_table
):
    history = RandomHistory(inputs)
    history.add_runs(range(60))
    Mirror(spark, target).adopt(inputs.dir)
    fail_write(failing_table)
    with pytest.raises(RuntimeError, match="killed"):
        sync_daily_runs(spark, inputs.dir, target=target)

    history.add_runs(range(60, 72))
    assert as_multiset(
        sync_daily_runs(spark, inputs.dir, target=target)
    ) == as_multiset(history.log)
    assert read_mirror_state(spark, target) == (history.contents, history.hashes)

    mtimes_before = get_file_mtimes(target)
    assert as_multiset(
        sync_daily_runs(spark, inputs.dir, target=target)
    ) == as_multiset(history.log)
    assert get_file_mtimes(target) == mtimes_before


def test_reload_replaces_all_rows_of_changed_files_and_is_idempotent(
    spark, inputs, target
):
    two_rows = data_file(("S", 2013, "Q01", 1), ("S", 2013, "Q02", 2))
    one_row = data_file(("S", 2013, "Q01", 5))
    remote_files = {
        "same": two_rows,
        "shrunk": one_row,
        "spoilt": b"no header",
        "new": one_row,
    }
    inputs.add(
        store_objects=[
            stored_object(f"d/{name}.Current", two_rows)
            for name in ("same", "shrunk", "spoilt")
        ],
        downloads=[
            download(i, 1, f"{name}.Current", remote_files[name])
            for i, name in enumerate(remote_files)
        ],
    )
    expected = as_multiset(
        [
            ("d/same.Current", 2, 3.0, False),
            ("d/shrunk.Current", 1, 5.0, True),
            ("d/new.Current", 1, 5.0, True),
        ]
    )
    assert (
        as_multiset(reload_changed_files(spark, inputs.dir, target=target)) == expected
    )

    mtimes_before = get_file_mtimes(target)
    assert (
        as_multiset(reload_changed_files(spark, inputs.dir, target=target)) == expected
    )
    assert get_file_mtimes(target) == mtimes_before


def test_reload_preserves_whitespace_in_object_keys(spark, inputs):
    inputs.add(
        store_objects=[stored_object(" d/a.Current", data_file(("S", 2013, "Q01", 1)))],
        downloads=[],
    )
    assert as_multiset(reload_changed_files(spark, inputs.dir)) == as_multiset(
        [(" d/a.Current", 1, 1.0, False)]
    )


def test_late_arriving_page_is_logged_but_not_applied(spark, inputs, target):
    inputs.add(
        listing_pages=[page(2, ["a.txt"]), page(3, [])],
        downloads=[download(2, 2, "a.txt", NEW)],
    )
    sync_daily_runs(spark, inputs.dir, target=target)
    inputs.add(
        listing_pages=[page(1, ["a.txt"])], downloads=[download(1, 1, "a.txt", OLD)]
    )
    sync_daily_runs(spark, inputs.dir, target=target)

    outcomes = (
        Table(spark, f"{target}/change_log")
        .read()
        .select("page_id", "outcome")
        .dropna()
    )
    assert as_multiset(outcomes) == as_multiset([(1, "late"), (2, "run"), (3, "idle")])
    assert read_mirror_state(spark, target)[0] == {"d/a.txt": NEW}


def test_repeated_upserts_do_not_rewrite_objects_table(spark, source, target):
    objects = Mirror(spark, target).adopt(source).objects
    updates = objects.read().filter("object_key = 'd/same.txt'")
    for _ in range(18):
        objects.upsert(updates)
    assert not objects.obsolete_paths()
