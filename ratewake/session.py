"""Spark session configuration, shared scratch storage and helpers for running Spark actions."""

import logging
import tempfile
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# The streams accept arbitrarily late data, so their state has to be stored off-heap.
STREAM_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap partition discovery parallelism to avoid one listing task per daily partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # A long-running job would otherwise keep every intermediate checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates the time to build large rule sets.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STREAM_STATE_SETTINGS,
}

_VIEW_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("ratewake").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@lru_cache
def _warn_if_machine_local(master: str, folder: str) -> None:
    if folder.startswith("file:") and not master.startswith("local"):
        log.warning(
            "%s is a local path; results are only right if every executor mounts the same folder",
            folder,
        )


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ratewake-"))
    _warn_if_machine_local(sc.master, sc.getCheckpointDir())
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result can be reused even after executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to be collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with :func:`materialize` and collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, metrics)
    return materialize(rows), observation.get


def create_small_dataframe(
    spark: SparkSession, records: Iterable[dict[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few config or metadata records without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def built_once[T](build: Callable[[], T]) -> Callable[[], T]:
    """Cache a large expression for the lifetime of the SparkContext, since building it takes many JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def sql_with_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    /,
    **parameters: Any,
) -> DataFrame:
    """Register temporary views and resolve a SQL statement under a lock so other threads cannot replace them."""
    with _VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement, parameters or None)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently and wait for all results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
