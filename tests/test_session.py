import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from ratewake.session import run_concurrently, materialize_and_measure, shared_folder
from ratewake.sources.files import Location, write_named_files
from tests.support import collect_sorted_tuples


def mock_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster. Its paths do not need to exist."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    assert (
        shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs://lake/shared"})
        )
        == "hdfs://lake/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_local_checkpoint_dir_on_cluster_logs_warning(caplog):
    assert (
        shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "file:/mnt/shared"})
        )
        == "file:/mnt/shared"
    )
    assert "every executor mounts" in caplog.text


def test_intermediate_results_use_shared_storage_instead_of_executor_cache(spark):
    shared_dir = Location(spark, shared_folder(spark))
    entries_before = set(shared_dir.children())
    df, metrics = materialize_and_measure(
        spark.range(4).select(rand().alias("x")), top=F.max("x")
    )
    assert set(shared_dir.children()) - entries_before and not df.is_cached
    assert collect_sorted_tuples(df)[-1] == (metrics["top"],)
    assert Location.scratch(spark).uri.startswith(shared_dir.uri)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failure_event = threading.Event()
    wait_results = []

    def action(item):
        if item == "bad":
            failure_event.set()
            raise KeyError(item)
        wait_results.append(failure_event.wait(10))

    with pytest.raises(KeyError):
        run_concurrently(spark, action, ["bad", "good"])
    assert wait_results == [True]


def test_write_named_files_retry_completes_partial_write(spark, folder):
    files_df = spark.range(0, 20, numPartitions=1).selectExpr(
        "concat(id, '.txt') AS path", "string(id) AS content"
    )
    with pytest.raises(Exception, match="leads out"):
        write_named_files(files_df.replace("10.txt", "../10.txt"), folder)
    assert 0 < len(folder.children()) < 20
    assert write_named_files(files_df, folder) == 20
    assert [(folder / f"{n}.txt").read_text() for n in range(20)] == [
        str(n) for n in range(20)
    ]
