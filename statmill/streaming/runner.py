"""Read input tables as streams and process them with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import cached
from statmill.session import with_settings
from statmill.sources.inputs import input_path, read_input
from statmill.storage import filesystem
from statmill.storage.tables import KeyedTable, LogTable

BatchHandler = Callable[[DataFrame, str], None]
Transform = Callable[[DataFrame], DataFrame]

DEFAULT_BATCHES = 3
# Split a large backlog into more batches than requested to limit reprocessing after a failure.
MAX_FILES_PER_BATCH = 10_000


class StreamRunner:
    """Run one streaming query over the tables in ``data_dir``, checkpointed in ``target``.

    An interrupted batch is replayed with the same *label*. Passing that label to table writes
    makes them idempotent.

    The first run permanently fixes the number of ``state_partitions``, so size it for the stream's
    eventual state. It defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str,
        batches: int,
        state_partitions: int | None = None,
    ):
        self.spark = self._session = spark
        self.data_dir = data_dir
        self.target = target
        self.batches = batches
        if state_partitions:
            self._session = with_settings(
                spark, {"spark.sql.shuffle.partitions": state_partitions}
            )

    def read(self, name: str) -> DataFrame:
        """Stream an input table with its declared schema, in about ``batches`` micro-batches.

        A directory is streamed in place, and later runs pick up newly added files. A single file
        cannot be read incrementally, so whenever it changes, its new rows are split into staging
        files under the target directory.
        """
        df = read_input(self.spark, self.data_dir, name)
        path = input_path(self.data_dir, name)
        if not filesystem.is_folder(self.spark, path):
            staging = LogTable(
                self.spark, f"{self.target}/deliveries/{name}", df.schema
            )
            version = filesystem.get_version_token(self.spark, path)
            if not staging.has(version):
                new_rows = df.exceptAll(staging.read()) if staging.exists() else df
                staging.append(
                    new_rows, version, math.ceil(new_rows.count() / self.batches)
                )
            commit_dirs = ",".join(
                commit.path.rpartition("/")[2] for commit in staging.commits()
            )
            path = f"{staging.path}/{{{commit_dirs}}}"
            df = staging.read()

        max_files = min(
            max(len(df.inputFiles()) // self.batches, 1), MAX_FILES_PER_BATCH
        )
        reader = self._session.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", max_files
        )
        # By default, Spark ignores files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(path)

    def drain(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        condense: Transform | None = None,
    ) -> None:
        """Call ``handler(batch, label)`` for each non-empty batch of available data, then stop.

        Each batch is first reduced by ``condense``, if given, and then cached.
        """

        def process_batch(batch: DataFrame, label: str) -> None:
            batch = condense(batch) if condense else batch
            with cached(batch) as n_rows:
                if n_rows:
                    handler(batch, label)

        self._run(stream, "append", process_batch)

    def drain_into(self, aggregate: DataFrame, table: KeyedTable) -> DataFrame:
        """Upsert the changed groups of a streaming aggregate into a table, and return its rows."""

        def upsert_batch(batch: DataFrame, label: str) -> None:
            if table.has(label):
                # The state store advances only if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                table.upsert(batch, label=label)

        self._run(aggregate, "update", upsert_batch)
        return table.read()

    def _run(self, stream: DataFrame, output_mode: str, handler: BatchHandler) -> None:
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(lambda batch, batch_id: handler(batch, f"batch-{batch_id}"))
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep only the first row per key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle. A first pass salted
    by input partition provides that, so a hot key does not overload a single task.
    """
    salted = stream.withColumn("_split", F.spark_partition_id())
    return (
        salted.dropDuplicates([*keys, "_split"])
        .drop("_split")
        .dropDuplicates(list(keys))
    )
