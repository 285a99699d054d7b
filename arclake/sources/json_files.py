"""Landed pages kept as JSON files, one response per file.

Layout: ``<root>/<dataset>/uploaded_at=<ts>/<file>.json`` where the file
name carries the page (``characters_<page>.json``, ``events_<page>.json``)
and, for full rosters, the event id (``char_events_<event_id>_<page>.json``).
:func:`read_json_pages` turns such a folder into the page-table shape the
jobs read (one row per file), so every job runs on it unchanged.  Each file
is read whole as one text value; the snapshot id comes from the folder name
(partition discovery, so a ``ts`` filter prunes folders), and file name and
modification time come from the file's metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arclake.sources.storage import read_if_there

#: Page number in a landed file name: the last number before ``.json``.
PAGE_IN_FILE_NAME = r"_(\d+)\.json$"


def read_json_pages(spark: SparkSession, root: str, dataset: str, ts: int | None = None,
                    glob: str = "*.json") -> DataFrame:
    """Page-table rows of the JSON files of one dataset.

    ``http_status`` is the envelope's numeric ``code`` (files keep no HTTP
    status), ``fetched_at`` the file's modification time and ``fetch_id`` a
    hash of path and time.  A folder with no matching file gives no rows.
    """
    base = f"{root.rstrip('/')}/{dataset}"
    path = base if ts is None else f"{base}/uploaded_at={int(ts)}"
    reader = spark.read.option("wholetext", True).option("pathGlobFilter", glob).option("basePath", base)
    files = read_if_there(lambda: reader.text(path))
    if files is None:
        from arclake.schemas import PAGE_TABLE

        return spark.createDataFrame([], PAGE_TABLE)
    if "uploaded_at" not in files.columns:
        files = files.withColumn("uploaded_at", F.lit(ts).cast("bigint"))
    name = F.col("_metadata.file_name")
    page = F.regexp_extract(name, PAGE_IN_FILE_NAME, 1).try_cast("int")
    modified = F.col("_metadata.file_modification_time")
    return files.select(
        F.xxhash64(F.col("_metadata.file_path"), modified).alias("fetch_id"),
        F.col("uploaded_at").cast("bigint").alias("uploaded_at"),
        page.alias("page"),
        (page * F.lit(100)).cast("bigint").alias("request_offset"),
        F.lit(100).cast("int").alias("request_limit"),
        modified.alias("fetched_at"),
        F.get_json_object("value", "$.code").try_cast("int").alias("http_status"),
        name.alias("file_name"),
        F.col("value").alias("body"),
    )
