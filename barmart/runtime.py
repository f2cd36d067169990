"""Session setup, DataFrame materialization, file system helpers and concurrent Spark actions."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs many small queries, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[set[DataFrame]] = ContextVar("scratch_scope")


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with ANSI mode (overflow raises) and adaptive skew join handling enabled."""
    conf = SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only local mode falls back to the
    system temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
    )


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory that is cleaned up at process exit."""
    return f"{_create_process_temp_dir(spark.sparkContext, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


@functools.cache
def _create_process_temp_dir(context: SparkContext, parent: str) -> str:
    """Create a per-process temp directory and delete only that directory at process exit."""
    path = f"{parent}/barmart-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(context, path)
    fs.mkdirs(hadoop_path)
    register_exit_hook(fs.delete, hadoop_path, True)
    return path


def register_exit_hook(cleanup: Callable[..., Any], *args: Any) -> None:
    """Call ``cleanup`` at process exit, ignoring Py4J errors in case the JVM has already stopped."""

    @atexit.register
    def run_cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            cleanup(*args)


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics. The files are kept until :func:`release_materialized` is called, the enclosing
    :func:`scratch_scope` exits or the process ends.
    """
    path = new_temp_path(rows.sparkSession)
    rows.write.parquet(path, mode="errorifexists", compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    _SCRATCH_SCOPE.get(set()).add(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again."""
    for df in dfs:
        fs, hadoop_path = _resolve_hadoop_path(
            df.sparkSession.sparkContext, _MATERIALIZED_PATHS.pop(df)
        )
        fs.delete(hadoop_path, True)


@contextmanager
def materialized(rows: DataFrame, compression: str = "snappy") -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize` and delete its files when the block exits."""
    materialized_df = materialize(rows, compression)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def scratch_scope() -> Iterator[set[DataFrame]]:
    """Track the DataFrames created by :func:`materialize` in the block and release them on exit.

    An operator cannot release intermediates that its result still depends on, but the job that
    writes the result can. To keep a DataFrame beyond the block, remove it from the yielded set.
    """
    tracked_dfs: set[DataFrame] = set()
    token = _SCRATCH_SCOPE.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _SCRATCH_SCOPE.reset(token)
        release_materialized(*(df for df in tracked_dfs if df in _MATERIALIZED_PATHS))


def create_directory(spark: SparkSession, path: str) -> bool:
    """Create a directory on the file system of ``path``. Return False if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from :meth:`DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one data file that Spark would read under ``directory``, or None."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, directory)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        path = entry.getPath().toString()
        if path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if data_file := path if entry.isFile() else find_data_file(spark, path):
            return data_file
    return None


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def _resolve_hadoop_path(context: SparkContext, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs don't leave the cluster idle.

    Returns their results in order. Any exception is raised after all actions have finished.
    """
    targets = (inheritable_thread_target(spark)(action) for action in actions)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
