"""Character history in a stored table that takes snapshots in any order.

Each version of a character is an interval of time.  A snapshot that comes
late can split an interval, join two, or move where one begins; a snapshot
that comes again changes nothing unless its pages changed.

The table is a row of parts.  A part holds all versions of the characters
that one addition has changed, and the newest part with a character counts.
So only changed characters are written, whether a snapshot is new or late.
Now and then the parts are written together into one.

A part counts once it is complete and listed in the log, so a stopped
addition leaves the table as it was and can simply be run again.  There may
be one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arclake.plans.history import CHARACTER_FIELDS, snapshot_state, versions_of
from arclake.session import materialize, work_dir
from arclake.sources.storage import read_if_there
from arclake.sources.tables import load

LOG_SCHEMA = "number int, folder string, whole boolean, snapshots array<bigint>"
#: Parts after which all are written together.
PARTS = 16


def _log(spark: SparkSession, store: str) -> list:
    """The parts in order, one short row per addition."""
    log = read_if_there(lambda: spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log"))
    return [] if log is None else sorted(log.collect(), key=lambda part: part["number"])


def _current(spark: SparkSession, store: str, log: list) -> DataFrame:
    """Every character's versions from the newest part that holds it."""
    last = max(i for i, part in enumerate(log) if part["whole"])
    parts = [
        spark.read.parquet(f"{store}/{part['folder']}").withColumn("part", F.lit(part["number"])) for part in log[last:]
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if len(parts) > 1:
        newest = rows.groupBy("id").agg(F.max("part").alias("part"))
        rows = rows.join(newest, ["id", "part"])
    # a character that is in no snapshot any more is kept as a row without times
    return rows.where(F.col("valid_from").isNotNull()).drop("part")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """``id, version``, the character's values, ``valid_from, valid_to``."""
    log = _log(spark, store)
    if not log:
        raise ValueError(f"no history at {store}")
    return _current(spark, store, log)


def held_snapshots(spark: SparkSession, store: str) -> set[int]:
    """The snapshots that the stored history has taken in."""
    return {ts for part in _log(spark, store) for ts in part["snapshots"]}


def _changed_ids(stored: DataFrame, states: DataFrame, snapshots: Sequence[int]) -> DataFrame:
    """Ids whose stored versions don't agree with the given snapshots: other
    values than at that time, no version yet, or a version that began with a
    snapshot which no longer has the id."""
    values = F.struct(*CHARACTER_FIELDS)
    versions = stored.select("id", "valid_from", "valid_to", values.alias("known"))
    at = F.col("first_uploaded_at")
    seen = states.select("id", "first_uploaded_at", values.alias("found"))
    agreeing = seen.join(versions, "id").where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
        & F.col("found").eqNullSafe(F.col("known"))
    )
    differing = seen.join(agreeing.select("id", "first_uploaded_at"), ["id", "first_uploaded_at"], "left_anti")
    begun = versions.where(F.col("valid_from").isin(*snapshots)).select("id", F.col("valid_from").alias("first_uploaded_at"))
    gone = begun.join(seen, ["id", "first_uploaded_at"], "left_anti")
    return differing.select("id").unionByName(gone.select("id")).distinct()


def add_snapshots(spark: SparkSession, store: str, entries: Callable[[tuple[int, ...]], DataFrame],
                  snapshots: Sequence[int]) -> None:
    """Take ``snapshots`` into the history at ``store``, new, late or again.

    ``entries`` gives the character entries of some snapshots.  It is asked
    for the given ones and, as those can change what follows, for all held
    ones after the first of them: none in daily use.
    """
    snapshots = sorted(set(snapshots))
    if not snapshots:
        return
    log = _log(spark, store)
    whole = not log
    if whole:
        rows = versions_of(snapshot_state(entries(tuple(snapshots)), CHARACTER_FIELDS))
    else:
        stored = _current(spark, store, log)
        held = {ts for part in log for ts in part["snapshots"]}
        recent = tuple(sorted({ts for ts in held if ts > snapshots[0]} | set(snapshots)))
        states = materialize(snapshot_state(entries(recent), CHARACTER_FIELDS))
        changed = materialize(_changed_ids(stored, states.where(F.col("first_uploaded_at").isin(*snapshots)), snapshots))
        # before the first given snapshot, where versions begin says it all
        earlier = stored.where(F.col("valid_from") < snapshots[0]).withColumnRenamed("valid_from", "first_uploaded_at")
        columns = ["id", *CHARACTER_FIELDS, "first_uploaded_at"]
        rows = versions_of(earlier.select(*columns).unionByName(states.select(*columns)).join(changed, "id", "left_semi"))
        whole = sum(1 for _ in log) - max(i for i, part in enumerate(log) if part["whole"]) >= PARTS
        if whole:
            rows = rows.unionByName(stored.join(changed, "id", "left_anti"))
        else:
            rows = changed.join(rows, "id", "left")
    folder = f"part-{uuid.uuid4().hex}"
    rows.write.parquet(f"{store}/{folder}")
    number = log[-1]["number"] + 1 if log else 1
    spark.createDataFrame([(number, folder, whole, snapshots)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")


# ---------------------------------------------------------------- jobs


def character_history_job(spark, tables_dir: str, store: str | None = None, snapshots: Sequence[int] | None = None) -> DataFrame:
    """All versions of every character, after taking ``snapshots`` (default:
    those that the history doesn't hold yet) into the one at ``store``
    (default: a new one below the session's checkpoint folder)."""
    from arclake.plans.silver import character_entries

    pages = load(spark, tables_dir, "character_pages")
    store = (store or work_dir(spark, "character-history")).rstrip("/")
    if snapshots is None:
        landed = {r["uploaded_at"] for r in pages.select("uploaded_at").distinct().collect()}
        snapshots = sorted(landed - held_snapshots(spark, store))
    add_snapshots(spark, store, lambda ts: character_entries(pages, ts), snapshots)
    return read_history(spark, store)
