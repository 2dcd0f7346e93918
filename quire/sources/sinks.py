"""Writers: atomic table publishing and one JSON document per book.

``publish`` writes a table to a fresh staging folder beside the target and
renames it into place only when every task has finished.  A reader therefore
sees the old table or the whole new one, never a half-written one.  A stopped
run leaves only its own staging folder, and the target is untouched, so
running again is safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class TargetExists(RuntimeError):
    """The target folder already holds a table; snapshots are never written over."""


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def _write(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> None:
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def publish(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None,
            replace: bool = False, **options) -> str:
    """Write ``df`` to ``target`` through a staging folder and one rename.

    With ``replace`` an existing target is moved aside to a backup folder
    first (it is not deleted), else an existing target raises
    ``TargetExists``.  Returns the target path.
    """
    return _swap_in(df.sparkSession, target, replace, lambda staging: _write(df, staging, fmt, partition_by, **options))


def publish_tables(tables: dict[str, DataFrame], target: str, replace: bool = False) -> str:
    """Write tables that belong together below ``target``; readers see all of them change or none."""
    def write_all(staging: str) -> None:
        for name, df in tables.items():
            _write(df, f"{staging}/{name}")
    return _swap_in(next(iter(tables.values())).sparkSession, target, replace, write_all)


def _swap_in(spark: SparkSession, target: str, replace: bool, write: Callable[[str], None]) -> str:
    target = target.rstrip("/")
    if not replace and path_exists(spark, target):
        raise TargetExists(f"{target} exists")
    staging = f"{target}._staging-{uuid.uuid4().hex}"
    write(staging)
    fs, target_path = _filesystem(spark, target)
    _, staging_path = _filesystem(spark, staging)
    backup_path = None
    if fs.exists(target_path):
        if not replace:
            raise TargetExists(f"{target} exists; the new table stays in {staging}")
        _, backup_path = _filesystem(spark, f"{target}._replaced-{uuid.uuid4().hex}")
        if not fs.rename(target_path, backup_path):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(staging_path, target_path):
        if backup_path is not None:
            fs.rename(backup_path, target_path)
        raise OSError(f"could not rename {staging} to {target}")
    return target


def write_documents(documents: DataFrame, out_dir: str) -> str:
    """Each book's JSON document ``(book_id, doc_text)`` under ``book_id=<id>/``, published atomically."""
    return publish(documents.select("book_id", "doc_text").repartition("book_id"), out_dir, fmt="text",
                   partition_by=["book_id"])
