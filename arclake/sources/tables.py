"""Loading the landing tables and choosing default snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The landing tables: the fetch-run log and the three page tables.
LANDING_TABLES = ("fetch_runs", "character_pages", "event_pages", "roster_pages")
PAGE_TABLES = ("character_pages", "event_pages", "roster_pages")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_SNAPSHOT_CACHE: dict[tuple, list[int]] = {}


def _table_version(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> tuple:
    """Size and modification time of the files of some tables, so cached
    facts about them are dropped as soon as a table changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    version = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            version.append((name, None))
            continue
        for status in fs.listStatus(path):
            version.append((name, status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(version)


def snapshots_with_events(spark: SparkSession, tables_dir: str) -> list[int]:
    """Snapshots that hold both character pages and event pages, ascending.

    One small aggregate over the ``uploaded_at`` column of the two tables;
    only the distinct snapshot ids reach the driver: a handful of values.
    The answer is kept while the two tables' files stay the same.
    """
    key = (tables_dir, _table_version(spark, tables_dir, ("character_pages", "event_pages")))
    if key not in _SNAPSHOT_CACHE:
        _SNAPSHOT_CACHE[key] = _snapshots_with_events(spark, tables_dir)
    return list(_SNAPSHOT_CACHE[key])


def _snapshots_with_events(spark: SparkSession, tables_dir: str) -> list[int]:
    chars = load(spark, tables_dir, "character_pages").select("uploaded_at", F.lit(1).alias("table"))
    events = load(spark, tables_dir, "event_pages").select("uploaded_at", F.lit(2).alias("table"))
    both = (
        chars.unionByName(events)
        .groupBy("uploaded_at")
        .agg(F.count_distinct("table").alias("tables"))
        .where(F.col("tables") == 2)
    )
    return sorted(r.uploaded_at for r in both.select("uploaded_at").collect())


def default_snapshot(spark: SparkSession, tables_dir: str) -> int:
    """The newest snapshot holding both character and event pages."""
    snaps = snapshots_with_events(spark, tables_dir)
    if not snaps:
        raise ValueError(f"no snapshot with character and event pages in {tables_dir}")
    return snaps[-1]


def default_snapshot_pair(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    """The two newest snapshots holding character and event pages (old, new)."""
    snaps = snapshots_with_events(spark, tables_dir)
    if len(snaps) < 2:
        raise ValueError(f"need two snapshots with character and event pages in {tables_dir}")
    return snaps[-2], snaps[-1]


def one_value(df: DataFrame, column: str):
    """The single value of a one-row aggregate, for choosing parameters."""
    row = df.select(F.col(column)).first()
    return None if row is None else row[0]
