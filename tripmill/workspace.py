"""Helpers to materialize DataFrames so they survive executor loss, and to run independent writes concurrently."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmill.schemas import PARQUET_OPTIONS
from tripmill.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster without it is refused.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or _create_temp_folder(
                sc.master
            )
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tripmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a reliable checkpoint so that downstream steps can reuse the result."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    # Checkpointing loses partitioning metadata. coalesce(1) restores it without moving data, avoiding later shuffles.
    return (
        checkpointed.coalesce(1) if is_single_partition(checkpointed) else checkpointed
    )


def is_single_partition(checkpointed: DataFrame) -> bool:
    """Return whether Spark kept the checkpointed DataFrame in at most one partition, based on its runtime size."""
    return checkpointed.rdd.getNumPartitions() <= 1


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared folder, passing any extra `options` to the writer.

    Has more startup overhead than `pin`, but enables column pruning and gives the optimizer accurate size
    statistics. Use it for wide tables and iterative algorithms, where size estimates would otherwise compound.
    """
    return _materialize_to_parquet(
        rows, new_scratch_path(rows.sparkSession, "stage"), **options
    )


class IterationCheckpoint:
    """Persists loop state between iterations as a staged table, retaining only the latest version."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_path(spark, "relay"))
        self._passes = 0

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage `rows`, which may derive from the previous iteration's table, then delete that previous table."""
        staged = _materialize_to_parquet(
            rows, self._folder.locate(f"pass-{self._passes + 1}")
        )
        self._folder.discard(f"pass-{self._passes}")
        self._passes += 1
        return staged


def _materialize_to_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS, **options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition rows read from a few unsplittable files across all cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key) if len(df.inputFiles()) < parallelism else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
