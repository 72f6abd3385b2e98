from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from statmill.errors import MissingInputError
from statmill.storage.scratch import materialize, get_shared_folder
from statmill.storage.tables import KeyedTable, LogTable, Table
from tests.builders import as_multiset, get_file_mtimes

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, target):
    assert Table(spark, target, SCHEMA).read().isEmpty()
    with pytest.raises(MissingInputError):
        Table(spark, target).read()


def test_replace_does_not_affect_existing_readers_or_files(spark, target, rows):
    table = Table(spark, target).replace(rows(("a", 1)))
    original_df = table.read()
    original_mtimes = get_file_mtimes(target)
    table.replace(rows(("b", 2))).initialize(rows(("c", 3)))

    assert as_multiset(Table(spark, target).read()) == as_multiset([("b", 2)])
    assert as_multiset(original_df) == as_multiset([("a", 1)])
    assert original_mtimes.items() <= get_file_mtimes(target).items()
    assert table.obsolete_paths() == [table.commits()[0].path]


def test_failed_write_is_not_visible_to_readers(spark, target):
    table = Table(spark, target).replace(spark.range(1))
    failing_expr = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("broken for the test")
    )
    with pytest.raises(Exception, match="broken for the test"):
        table.replace(spark.range(8).select(failing_expr.alias("id")), label="second")
    assert table.read().count() == 1
    assert table.replace(spark.range(8), label="second").read().count() == 8


def test_append_is_idempotent_per_label(spark, target, rows):
    log = LogTable(spark, target, SCHEMA)
    for label in ["2025-04-01T00:00 a/b*", "2025-04-01T00:00 a/b*", "other"]:
        log.append(rows(("a", 1)), label)
    assert log.read().count() == 2


@pytest.mark.parametrize("max_changes", [2, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, target, rows, max_changes):
    table = KeyedTable(spark, target, ["key"], max_changes=max_changes)
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("e", 1)))
    table.upsert(rows(("a", 3)), remove=rows(("b", 0)), label="first")
    table.upsert(rows(("d", 4), ("d", 4)), remove=rows(("c", 0), ("d", 0)))
    table.upsert(rows(("b", 5)), remove=rows(("a", 0)))
    table.upsert(rows(("a", 3)), remove=rows(("b", 0)), label="first")

    expected = as_multiset([("b", 5), ("d", 4), ("d", 4), ("e", 1)])
    assert (
        as_multiset(table.read())
        == as_multiset(KeyedTable(spark, target, ["key"]).read())
        == expected
    )
    assert bool(table.obsolete_paths()) == (max_changes == 2)


def test_tombstone_row_deletes_key(spark, target, rows):
    table = KeyedTable(spark, target, ["key"]).replace(
        rows(("a", 1), ("b", 1), ("c", 1))
    )
    table.upsert(rows(("a", -1), ("b", None), ("d", -1)), withdrawn=F.col("value") < 0)

    assert as_multiset(table.read()) == as_multiset([("b", None), ("c", 1)])
    versions = table.read_versions().filter("key = 'a'")
    assert as_multiset(versions) == as_multiset(
        [("a", 1, None, None), ("a", -1, True, 2)]
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_compaction_resumes_after_last_completed_bucket(
    spark, target, rows, fail_write
):
    table = KeyedTable(spark, target, ["key"], SCHEMA, max_changes=None)
    table.replace(rows(*zip("abcdef", range(6)))).upsert(
        rows(("a", 9)), remove=rows(("b", 0))
    )
    fail_write("target", nth=3)
    with pytest.raises(RuntimeError, match="killed"):
        table.compact_by_bucket(2)
    table.upsert(rows(("g", 6)), remove=rows(("c", 0), ("d", 0))).compact_by_bucket(2)

    assert as_multiset(table.read()) == as_multiset(
        [("a", 9), ("e", 4), ("f", 5), ("g", 6)]
    )
    assert table.obsolete_paths() == [commit.path for commit in table.commits()[:2]]
    assert len(table.commits()) == 7
