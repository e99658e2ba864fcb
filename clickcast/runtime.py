"""Spark session setup, shared scratch storage and the broadcast/collect size limit."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.clickcast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Training runs many short Python tasks, and Unix domain sockets connect faster than TCP. Local
# mode only: container directories on a cluster can exceed the socket path length limit.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. The library also works with any other."""
    builder = SparkSession.builder.appName("clickcast")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle cleanup after each query so loops do not accumulate files."""
    return session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size to bound memory when sending wide rows to Python."""
    return session_setting(spark, BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast/collect limit in bytes, above which operators fall back to a shuffle."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class PickleByValue:
    """Wrapper that pickles an object with its class definitions and unpickles as that object."""

    def __init__(self, value: object):
        self.data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.data,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even to executors without this package installed."""
    return spark.sparkContext.broadcast(PickleByValue(value))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="clickcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_bucketed(rows: DataFrame, join_key: str) -> DataFrame:
    """Checkpoint rows partitioned and sorted by `join_key` so later joins do not reshuffle them."""
    # The checkpoint only preserves the plan's partitioning when AQE is disabled.
    with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(rows.repartition(join_key).sortWithinPartitions(join_key))


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context and unpersist it on exit."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow so Spark knows its size."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
