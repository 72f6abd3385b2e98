"""Load, compare, compact and audit the snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.objects import content_hash
from statmill.operators.sequences import collapse_runs, with_previous
from statmill.plans.indicators.ingest import read_snapshots
from statmill.sources.inputs import read_input
from statmill.sources.snapshots import (
    FEED_KEY,
    SNAPSHOT_ORDER,
    filter_object_created_events,
    get_latest_snapshots,
    parse_raw_records,
    explode_snapshot_records,
    with_figures,
)
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import Table


def load_snapshot_records(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load all stored JSON snapshots into one typed table and quarantine the unreadable ones."""
    target = target or new_scratch_path(spark, "snapshot-records")
    snapshots = read_snapshots(spark, data_dir, ingested)
    unreadable = snapshots.filter(parse_raw_records().isNull())
    records_table = Table(spark, f"{target}/snapshot_records")
    run_concurrently(
        spark,
        lambda: records_table.replace(explode_snapshot_records(snapshots)),
        lambda: Table(spark, f"{target}/unreadable_snapshots").replace(unreadable),
    )
    return records_table.read()


def latest_snapshot_per_feed(
    spark: SparkSession, data_dir: str, *, ingested: str | None = None
) -> DataFrame:
    """Return metadata for each feed's latest snapshot. Older snapshots are not parsed."""
    snapshots = read_snapshots(spark, data_dir, ingested)
    latest_snapshots = get_latest_snapshots(snapshots).select(
        *FEED_KEY,
        "object_key",
        "last_modified",
        F.array_size(parse_raw_records()).alias("n_records"),
    )
    return latest_snapshots.join(
        snapshots.groupBy(*FEED_KEY).agg(F.count("*").alias("n_snapshots")), FEED_KEY
    )


def snapshot_revisions(
    spark: SparkSession, data_dir: str, *, ingested: str | None = None
) -> DataFrame:
    """Return the yearly figures added, restated or dropped between consecutive snapshots.

    Snapshots without figures are skipped so that a corrupt file is not mistaken for dropped
    figures.
    """
    parsed = materialize(with_figures(read_snapshots(spark, data_dir, ingested)))
    non_empty = parsed.filter("cardinality(figures) > 0")
    pairs = with_previous(
        non_empty.select(*FEED_KEY, *SNAPSHOT_ORDER),
        FEED_KEY,
        SNAPSHOT_ORDER,
        {"previous_key": "object_key"},
    )
    current = non_empty.selectExpr("object_key", "figures AS later")
    previous = non_empty.selectExpr("object_key AS previous_key", "figures AS earlier")
    joined = pairs.join(current, "object_key").join(previous, "previous_key")
    yearly_figures = joined.selectExpr(
        "object_key",
        "previous_key",
        """explode(map_zip_with(
               earlier, later, (year, old, new) -> named_struct('old', old, 'new', new)
           )) AS (year, figure)""",
    )
    return yearly_figures.filter("NOT figure.old <=> figure.new").selectExpr(
        "object_key",
        "previous_key",
        "year",
        """CASE WHEN figure.old IS NULL THEN 'added'
                WHEN figure.new IS NULL THEN 'dropped'
                ELSE 'restated' END AS change""",
        "figure.old AS old_value",
        "figure.new AS new_value",
    )


def compact_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Compact snapshots into one history table, removing consecutive duplicates within each feed.

    Returns each retained snapshot's validity interval and the number of snapshots it represents.
    """
    target = target or new_scratch_path(spark, "snapshot-history")
    snapshots = read_snapshots(spark, data_dir, ingested)
    hashed = snapshots.select(
        *FEED_KEY, *SNAPSHOT_ORDER, content_hash("body"), F.lit(1).alias("n_snapshots")
    )
    runs = collapse_runs(
        hashed, FEED_KEY, SNAPSHOT_ORDER, "content_id", sums=["n_snapshots"]
    )
    versions = runs.selectExpr(
        "object_key",
        *FEED_KEY,
        "last_modified AS valid_from",
        "valid_to",
        "n_snapshots",
    )
    # Use a shuffle hash join: the bodies compress so well that Spark could underestimate their
    # size and broadcast them.
    history = versions.hint("shuffle_hash").join(
        snapshots.select("object_key", "body"), "object_key"
    )
    return (
        Table(spark, f"{target}/snapshot_history").replace(history).read().drop("body")
    )


def notification_audit(
    spark: SparkSession, data_dir: str, *, ingested: str | None = None
) -> DataFrame:
    """Reconcile queue notifications with the stored snapshots.

    Flags snapshots with missing or duplicate notifications, and notifications with no snapshot.
    """
    per_message = (
        filter_object_created_events(read_input(spark, data_dir, "queue_messages"))
        .groupBy("object_key", "message_id")
        .agg(
            F.count_distinct("received_at").alias("n"),
            F.min("received_at").alias("first"),
        )
    )
    notifications = per_message.groupBy("object_key").agg(
        F.count("*").alias("n_messages"),
        F.sum("n").alias("n_deliveries"),
        F.min("first").alias("first_received_at"),
    )
    stored = read_snapshots(spark, data_dir, ingested).selectExpr(
        "object_key", "true AS stored"
    )
    return (
        notifications.join(stored, "object_key", "full")
        .fillna(0, ["n_messages", "n_deliveries"])
        .selectExpr(
            "* EXCEPT (stored)",
            """CASE WHEN stored IS NULL THEN 'no_object'
                    WHEN n_deliveries = 0 THEN 'unannounced'
                    WHEN n_deliveries > 1 THEN 'repeated'
                    ELSE 'once' END AS status""",
        )
    )
