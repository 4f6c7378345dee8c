"""Read the feed as a stream and apply each micro-batch to a set of tables exactly once."""

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.schemas import FEED
from tripmill.sources.files import Folder
from tripmill.sources.tableset import TableSet

log = logging.getLogger(__name__)

MAX_BATCH_BYTES = 64 << 30


def read_feed_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed from `source`, which is either a folder of Parquet files or a single file.

    Each micro-batch is limited to `files_per_batch` files if given, or to `MAX_BATCH_BYTES` otherwise.
    """
    parent, name = posixpath.split(str(source).rstrip("/"))
    if Folder(spark, parent or ".").is_file(name):
        # Spark's file source accepts a glob that matches a single file, but not a plain file path.
        source = posixpath.join(parent, f"{{{name}}}")
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.schema(FEED).options(**limit).parquet(str(source))


def start_table_sink(
    stream: DataFrame,
    target: str,
    job_name: str,
    process_batch: Callable[[TableSet, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch(tables, batch)` for each batch of new or updated rows, in one transaction per batch.

    The batch ID is committed together with the changes, so writes are idempotent: a batch that Spark replays
    after a restart is detected and skipped. The checkpoint is stored in `target`, alongside the tables.
    `every` is the trigger interval; if omitted, the query processes all available data and stops.
    """
    tables = TableSet(stream.sparkSession, target)
    folder = Folder(stream.sparkSession, target)
    load_id = f"stream/{job_name}"
    checkpoint_dir = f"_checkpoints/{job_name}"
    if tables.has(load_id) and not folder.exists(checkpoint_dir):
        # Without the checkpoint, batch IDs would restart at zero and new batches would be skipped as replays.
        raise RuntimeError(
            f"{folder.locate(checkpoint_dir)} is missing: restore it, or stream into a new target"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        tables.refresh()
        if tables.has(load_id, batch_id):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with tables.transaction(load_id, batch_id):
            process_batch(tables, batch)
        log.info("%s: committed batch %d to %s", job_name, batch_id, target)

    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode("update")
        .option("checkpointLocation", folder.locate(checkpoint_dir))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
