"""Storage utilities for the cluster's shared file system.

Intermediate tables are written under ``spark.checkpoint.dir`` so that they survive executor loss.
Each application creates its own subdirectory there, which is deleted when the application exits.
"""

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from odograph.session import default_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

logger = logging.getLogger(__name__)

_run_folders: dict[tuple[str, str], str] = {}


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, target = _resolve_path(spark, path)
    return file_system.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target) and file_system.getFileStatus(target).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, target = _resolve_path(spark, path)
    return file_system.getContentSummary(target).getLength()


def folder_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    """Return a writer that forces ``_SUCCESS`` markers and static partition overwrite mode."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "static",
    }
    return rows.write.options(**options).mode(mode)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a :func:`folder_writer` has committed to ``folder``."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, target = _resolve_path(spark, path)
    if not file_system.mkdirs(target):
        raise OSError(f"cannot create the folder {path}")


def move_file(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file within one file system."""
    file_system, source = _resolve_path(spark, path)
    if not file_system.rename(source, _resolve_path(spark, destination)[1]):
        raise OSError(f"cannot move {path} to {destination}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, target = _resolve_path(spark, folder)
    if not file_system.exists(target):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(target)]


def list_partition_values(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the ``<label>=<n>`` partition values directly under ``folder``, in ascending order."""
    entries = (name.partition("=") for name in list_child_names(spark, folder))
    return sorted(int(value) for name, _, value in entries if name == label)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    # The driver's local file system is visible to all tasks only in local mode.
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _run_folders:
        folder = f"{shared_dir}/odograph-{uuid4().hex}"
        make_folder(spark, folder)
        file_system, target = _resolve_path(spark, folder)
        file_system.deleteOnExit(target)
        _run_folders[key] = folder
    return _run_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    return f"{_get_run_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path on shared storage and delete it when the context exits."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        file_system, target = _resolve_path(spark, folder)
        file_system.delete(target, True)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics. In a join, Spark
    broadcasts the table only if it is below the broadcast threshold, and otherwise uses a shuffle
    whose skewed partitions adaptive query execution can split.
    """
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession, label))


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize_bucketed(
    frame: DataFrame, label: str, key: str, buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so grouping or joining on ``key`` needs no shuffle."""
    spark = frame.sparkSession
    table_name = f"odograph_{uuid4().hex}"
    frame.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, label), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


class Workspace:
    """Manages the intermediate tables of a single computation. See :func:`workspace`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._tables: dict[DataFrame, str] = {}

    def store(self, frame: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but scoped to the lifetime of the workspace."""
        folder = f"{self._folder}/{label}-{uuid4().hex[:12]}"
        with default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            table = _write_and_reload(frame, folder)
        self._tables[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            file_system, target = _resolve_path(self._spark, self._tables.pop(table))
            file_system.delete(target, True)

    def replace(
        self, table: DataFrame, replacement: DataFrame, label: str
    ) -> DataFrame:
        """Store ``replacement``, which may depend on ``table``, then release ``table``."""
        stored_df = self.store(replacement, label)
        self.release(table)
        return stored_df


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace on shared storage and delete all its tables when the context exits."""
    with temporary_folder(spark, label) as folder:
        yield Workspace(spark, folder)


def write_version(
    rows: DataFrame, table_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as the table's next ``version=<n>`` and read them back.

    Nothing is overwritten, so a run can safely fail or read from an earlier version.
    """
    spark = rows.sparkSession
    version = max(list_partition_values(spark, table_dir, "version"), default=0) + 1
    folder = f"{table_dir}/version={version}"
    folder_writer(rows, "error").parquet(folder, partitionBy=partition_by)
    logger.info("wrote %s", folder)
    return spark.read.schema(rows.schema).parquet(folder)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Return the path of the table's latest committed version, or ``None`` if there is none."""
    versions = reversed(list_partition_values(spark, table_dir, "version"))
    folders = (f"{table_dir}/version={version}" for version in versions)
    return next((folder for folder in folders if is_committed(spark, folder)), None)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lost blocks are recomputed.

    Caching is eager so that the planner knows the size. A small batch can then be broadcast when
    it is joined with stored state, which avoids shuffling that state.
    """
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()
