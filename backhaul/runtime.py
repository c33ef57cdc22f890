"""Spark session setup and execution helpers shared by all jobs."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Larger Arrow batches are no faster, and the JVM and each Python worker retain several times their peak batch size.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
# The JVM does not JIT-compile methods above this size, which whole-stage codegen would produce for wide rows.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_MAX_CONCURRENT_ACTIONS = 8
_REPARTITION_MIN_BYTES = 1 << 20
_REPARTITION_MAX_BYTES = 128 << 20

# Reference counts of active ``defaulting`` blocks per (session, config key), and the lock that guards them.
_borrowers, _lending = Counter(), threading.Lock()


def build_session(
    app_name: str = "backhaul", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with adaptive execution and RocksDB streaming state. Cluster sizing is left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        **CODEGEN_SETTINGS,
        **STATE_SETTINGS,
        **SMALL_BATCHES,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving the caller's configuration unchanged."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference counted, so when blocks overlap across threads, the last one to exit unsets them. Concurrent
    queries also see these settings, so they must not affect query results.
    """
    acquired_keys = []
    try:
        with _lending:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _borrowers[spark, key]:
                    continue
                _borrowers[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _lending:
            for key in acquired_keys:
                _borrowers[spark, key] -= 1
                if not _borrowers[spark, key]:
                    del _borrowers[spark, key]
                    spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="backhaul-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared subdirectory that holds all of this application's checkpoints, so they can expire together."""
    shared_folder(spark)
    return spark.sparkContext.getCheckpointDir()


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new Parquet directory, keeping generated code JIT-compilable even in an external session."""
    with defaulting(df.sparkSession, CODEGEN_SETTINGS):
        df.write.parquet(path, partitionBy=partition_by)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, where it survives executor loss.

    Downstream steps benefit from column pruning, and joins are planned from its actual size rather than an estimate.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_in_order(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a full-size stage in this session."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is estimated to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a table that may be a single Parquet row group, so expensive per-row work uses all cores.

    Very small tables, and large ones that already scan in parallel, are returned unchanged to avoid a shuffle.
    """
    if _REPARTITION_MIN_BYTES <= estimated_bytes(df) <= _REPARTITION_MAX_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_key
        )
    return df


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *[lambda item=item: action(item) for item in items])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or summary rows as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
