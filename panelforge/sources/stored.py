"""Tables kept in the shared folder: build-once tables, versioned partitions and tables for one run.

Nothing is ever replaced in place. Each write makes a new ``version=N`` folder,
which counts from the moment its ``_SUCCESS`` marker exists, so readers see the
old rows or the new ones, also when a job dies halfway. One job at a time may
write a table. Old versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelforge.session import work_dir


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The path as Hadoop names it, and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (HDFS, object store or local)."""
    hadoop_path, system = _file_system(spark, path)
    return bool(system.exists(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    hadoop_path, system = _file_system(spark, pattern)
    return sorted(found.getPath().toString() for found in system.globStatus(hadoop_path) or [])


def file_stamps(spark: SparkSession, pattern: str) -> dict[str, tuple[int, int]]:
    """Length and modification time of every file that matches ``pattern``."""
    hadoop_path, system = _file_system(spark, pattern)
    return {found.getPath().toString(): (found.getLen(), found.getModificationTime()) for found in system.globStatus(hadoop_path) or []}


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    return [marker.rpartition("/")[0] for marker in matching_paths(spark, f"{path}/version=*/_SUCCESS")]


def write_version(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``rows`` as the newest version of the table at ``path``."""
    taken = matching_paths(rows.sparkSession, f"{path}/version=*")
    number = int(taken[-1].rpartition("=")[2]) + 1 if taken else 1
    rows.write.partitionBy(*partition_by).parquet(f"{path}/version={number:010d}")


def newest_path(spark: SparkSession, path: str) -> str | None:
    """Where the newest complete version of the table at ``path`` lies; None when there is none."""
    complete = _complete_versions(spark, path)
    return complete[-1] if complete else None


def newest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``; None when there is none."""
    newest = newest_path(spark, path)
    return spark.read.parquet(newest) if newest else None


def current_partitions(spark: SparkSession, path: str, column: str, values: list | None = None) -> DataFrame | None:
    """Each partition of ``column`` as its newest version holds it; None when nothing is stored.

    A version need only hold the partitions that changed. ``values`` limits
    the partitions read.
    """
    complete = set(_complete_versions(spark, path))
    newest: dict[str, str] = {}
    for folder in matching_paths(spark, f"{path}/version=*/{column}=*"):
        version, _, partition = folder.rpartition("/")
        if version in complete:
            newest[partition.partition("=")[2]] = folder
    wanted = newest if values is None else {str(v) for v in values} & set(newest)
    if not wanted:
        return None
    return spark.read.option("basePath", path).parquet(*[newest[v] for v in sorted(wanted)]).drop("version")


def materialize_once(spark: SparkSession, path: str, build: Callable[[], DataFrame], overwrite: bool = False) -> DataFrame:
    """The table stored at ``path``; it is built and stored first when absent or when ``overwrite`` is set."""
    if overwrite or not _complete_versions(spark, path):
        write_version(build(), path)
    return newest_version(spark, path)


def folder_for_run(spark: SparkSession, create: bool = False) -> str:
    """A name for a new folder in the shared folder; Spark's JVM deletes it when the application ends.

    Spark's writers make the folder themselves; ``create`` is for other writers.
    """
    path = f"{work_dir(spark)}/panelforge-{uuid.uuid4().hex}"
    hadoop_path, system = _file_system(spark, path)
    if create:
        system.mkdirs(hadoop_path)
    system.deleteOnExit(hadoop_path)
    return path


def stored_for_run(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to a folder for this run and returns the stored table.

    Later steps then read the result instead of computing it again, also after
    the loss of an executor.
    """
    path = folder_for_run(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
