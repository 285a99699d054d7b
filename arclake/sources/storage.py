"""Snapshot storage: each table is a folder of ``uploaded_at=<ts>`` parts.

Writing a snapshot overwrites exactly its own partition folder, so a rerun
replaces that snapshot's rows and leaves every other snapshot untouched.
(Dynamic partition overwrite would keep stale rows when the new data is
empty, because it only replaces partitions that receive rows.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path doesn't exist.  Every other
    failure is raised, so an unreadable table never passes for an empty one."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def snapshot_path(root: str, table: str, ts: int) -> str:
    return f"{root.rstrip('/')}/{table}/uploaded_at={int(ts)}"


def write_snapshot(df: DataFrame, root: str, table: str, ts: int) -> str:
    """Write ``df`` as snapshot ``ts`` of ``table`` below ``root``, replacing
    that snapshot only.  Returns the folder written."""
    path = snapshot_path(root, table, ts)
    out = df.drop("uploaded_at") if "uploaded_at" in df.columns else df
    out.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, table: str, ts: int | None = None) -> DataFrame:
    """Read ``table`` below ``root``; with ``ts``, only that snapshot's
    partition folder is listed and scanned (partition pruning)."""
    df = spark.read.option("basePath", f"{root.rstrip('/')}/{table}").parquet(
        f"{root.rstrip('/')}/{table}"
    )
    df = df.withColumn("uploaded_at", F.col("uploaded_at").cast("bigint"))
    if ts is not None:
        df = df.where(F.col("uploaded_at") == F.lit(int(ts)).cast("bigint"))
    return df


def write_landing(pages: DataFrame, root: str, dataset: str, ts: int) -> str:
    """Land fetched pages as snapshot ``ts`` of ``dataset``: one row per
    page with its response body unchanged, replacing that snapshot only.

    Pages are kept as a Parquet page table rather than one small file per
    page; :mod:`arclake.sources.json_files` reads page-per-file folders.
    """
    return write_snapshot(pages, root, dataset, ts)


def read_current(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest version of a table kept by :func:`write_current`, or None
    before the first."""
    versions = read_if_there(lambda: spark.read.parquet(f"{store.rstrip('/')}/versions"))
    if versions is None:
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{store.rstrip('/')}/version-{newest}")


def write_current(df: DataFrame, store: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``store``.

    It goes to a folder of its own and counts only once it is complete and
    listed, so ``df`` may read the current version and a stopped write
    leaves that one in place.
    """
    spark, root = df.sparkSession, store.rstrip("/")
    versions = read_if_there(lambda: spark.read.parquet(f"{root}/versions"))
    version = 1 if versions is None else versions.agg(F.max("version")).first()[0] + 1
    df.write.mode("overwrite").parquet(f"{root}/version-{version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/version-{version}")
