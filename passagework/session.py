"""Spark session setup, shared temporary storage and package distribution to Python workers."""

import io
import os
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from passagework.sources.filesystem import FileSystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this, a long-running stream would retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs overflow the default cache of 100 generated classes and keep recompiling them.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # These jobs share one package, and per-session class loaders slow down codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # TCP packet delays add latency to every Python task. Unix socket paths must be short.
    "spark.python.unix.domain.socket.enabled": os.name == "posix",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

_contexts_with_package = weakref.WeakSet()


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("passagework")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_CONF | (conf or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a folder that is removed when
    the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = f"file:{tempfile.gettempdir()}/passagework-{uuid.uuid4().hex}"
        FileSystem(spark, folder).make_temporary_folder(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is removed when the application ends."""
    folder = f"{get_shared_folder(spark)}/passagework-{label}-{uuid.uuid4().hex}"
    filesystem = FileSystem(spark, folder)
    filesystem.make_temporary_folder(folder)
    return filesystem.qualify(folder)


def make_temp_table_name(table: str) -> str:
    """Return a catalog name for ``table``, qualified with a unique namespace."""
    return f"passagework_{uuid.uuid4().hex}.{table}"


@contextmanager
def setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config. Streams started in the block keep the override."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def clone_session_with_conf(
    spark: SparkSession, key: str, value: int | str
) -> SparkSession:
    """Create a session with the config of ``spark`` plus one override, isolated from other jobs."""
    new_session = spark.newSession()
    for conf_key, conf_value in (
        spark.conf.getAll | {key: value}
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(conf_key, conf_value)
    return new_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the plan of ``df`` to another session in the same application."""
    view_name = f"passagework_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to about one task per core, unless already configured.

    Spark's default is one task per path up to 10,000, and launching those tasks takes far longer
    than the listing itself.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(16, spark.sparkContext.defaultParallelism)
        )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless already configured.

    A task makes several copies of a batch, and its worker retains that memory while idle. The
    setting is not restored afterwards, because Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 << 20)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers that do not have it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    path = f"{create_temp_folder(spark, 'code')}/passagework-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).create(path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def _iter_module_files(package, prefix: str):
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
