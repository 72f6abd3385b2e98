"""Export the mirror and snapshot tables as plain files for consumers without Spark.

Exports are incremental: an output folder can be reused, and only new or changed files are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.objects import file_key
from statmill.operators.joins import enrich_by_key
from statmill.plans.indicators.ingest import SnapshotStore
from statmill.plans.mirror.folder import load_states, save_states
from statmill.plans.mirror.inventory import scan_inventory
from statmill.plans.mirror.sync import Mirror
from statmill.sources.folders import FileFolder
from statmill.sources.inputs import read_input
from statmill.sources.listings import MIRRORED_SUFFIXES
from statmill.sources.manifests import serialize_manifests, parse_manifests
from statmill.sources.snapshots import parse_raw_records
from statmill.storage.scratch import materialize, new_scratch_path


def export_mirror(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    folder: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """Sync the mirror, then update the files and JSON manifests in ``folder`` to match it.

    Returns each file's ``status`` (``written``, ``unchanged``, ``failed`` with an ``error``, or
    ``pending_removal``) and its size and MD5 as read back. The manifests are saved last and exclude
    failed writes.
    """
    export_folder = FileFolder(spark, folder or new_scratch_path(spark, "mirror-files"))
    mirror = Mirror(spark, target or new_scratch_path(spark, "mirror"))
    mirror.sync_from(data_dir, suffixes)
    objects = mirror.objects.read()
    manifests = mirror.manifests.read().select("*", file_key())
    published = materialize(
        parse_manifests(load_states(export_folder, export_folder.files())).select(
            "*", file_key()
        )
    )

    write_results = export_folder.write_changed(objects)
    stale_keys = published.join(objects, "object_key", "left_anti").select("object_key")
    stale_keys = stale_keys.join(manifests, "object_key", "left_anti")
    export_folder.retire(stale_keys)
    valid_entries = manifests.join(
        write_results.filter("status = 'failed'"), "object_key", "left_anti"
    )
    save_states(
        export_folder,
        serialize_manifests(valid_entries, manifests.unionByName(published)),
    )

    statuses = write_results.union(
        stale_keys.selectExpr("object_key", "'pending_removal'", "NULL")
    )
    inventory = scan_inventory(export_folder.read(export_folder.files())).select(
        "object_key", "size", "hash"
    )
    return enrich_by_key(statuses, inventory, ["object_key"])


def export_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the responses, and export each snapshot's typed records as a JSON file in ``folder``.

    Returns each file's ``status``, any ``error``, and its record count as read back.
    """
    export_folder = FileFolder(
        spark, folder or new_scratch_path(spark, "snapshot-files")
    )
    store = SnapshotStore(spark, target or new_scratch_path(spark, "snapshots"))
    store.ingest(read_input(spark, data_dir, "api_responses"))

    write_results = export_folder.write_changed(
        store.documents().withColumn("content", F.encode("body", "UTF-8"))
    )
    exported_files = export_folder.read(
        export_folder.files().join(write_results, "object_key", "left_semi")
    )
    record_counts = exported_files.withColumn(
        "body", F.decode("content", "UTF-8")
    ).select("object_key", F.array_size(parse_raw_records()).alias("n_records"))
    return enrich_by_key(write_results, record_counts, ["object_key"])
