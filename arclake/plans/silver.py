"""Silver layer: landed pages flattened into character, event and member rows.

Every function takes the page tables as DataFrames and a snapshot id
``ts``.  The current response of each landed file is chosen without moving
response bodies (see :mod:`arclake.sources.pages`).

Event rosters are kept flat (one row per member) for everything
downstream; the nested ``roster`` array is only built for the silver event
table itself.  The crossover event alone holds a large share of all roster
rows, and the flat form lets joins and aggregates spread it over many
tasks instead of routing it through one array.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arclake.functions.dates import days_between, parse_event_date
from arclake.functions.ids import id_after, roster_file_event_id, roster_file_page
from arclake.operators.nested import nest, prefer_override
from arclake.operators.skew import known_hot_keys, split_hot_join
from arclake.schemas import CHARACTER_RECORD, EVENT_RECORD, ROSTER_RECORD
from arclake.sources.pages import used_records

COUNTERS = ("comics_available", "events_available", "stories_available", "series_available")
MEMBER_FIELDS = ("character_name", "character_id")


def run_date_col(run_date: _dt.date | str | None) -> Column:
    """The run date stamp: a given date, else the current date."""
    if run_date is None:
        return F.current_date()
    return F.lit(str(run_date)).cast("date")


# ---------------------------------------------------------------- characters


def character_columns(rec: DataFrame) -> DataFrame:
    """Silver character columns of parsed character records."""
    return rec.select(
        "uploaded_at",
        "page",
        "file_name",
        "fetch_id",
        "position",
        F.col("record.id").alias("id"),
        F.col("record.name").alias("name"),
        F.col("record.description").alias("description"),
        F.col("record.comics.available").alias("comics_available"),
        F.col("record.events.available").alias("events_available"),
        F.col("record.stories.available").alias("stories_available"),
        F.col("record.series.available").alias("series_available"),
    )


def character_entries(character_pages: DataFrame, ts: int | None) -> DataFrame:
    """One row per record of the current character listing pages, repeats
    kept: ``uploaded_at, page, file_name, fetch_id, position`` and the
    silver character columns.  ``ts=None`` takes every snapshot."""
    return character_columns(used_records(character_pages, CHARACTER_RECORD, ts))


def silver_characters(character_pages: DataFrame, ts: int, run_date=None) -> DataFrame:
    """The silver character table of snapshot ``ts``.

    One row per record of the used pages, with no deduplication; names and
    descriptions as given; the four counters are the ``available`` fields
    of the record's collections (null when a collection is absent).
    """
    return character_entries(character_pages, ts).select(
        "id", "name", "description", *COUNTERS, run_date_col(run_date).alias("run_date")
    )


def pages_without_records(pages: DataFrame, ts: int) -> DataFrame:
    """Landed files of snapshot ``ts`` whose current response yields no record.

    Reported after a silver build so a failed or empty page is visible.
    Bodies are classified where they are read; only narrow attempt rows
    meet in the latest-attempt aggregate.
    """
    from arclake.plans.landing import _latest, classified_attempts
    from arclake.sources.pages import in_snapshot

    attempts = classified_attempts(in_snapshot(pages, ts))
    latest = _latest(attempts, ["uploaded_at", "file_name"], ["page", "http_status", "good", "records"])
    empty = ~F.col("latest.good") | (F.col("latest.records") == 0)
    return latest.where(empty).select(
        "file_name",
        F.col("latest.page").alias("page"),
        F.col("latest.http_status").alias("http_status"),
        F.col("latest.fetch_id").alias("fetch_id"),
    )


# ---------------------------------------------------------------- events


def event_columns(rec: DataFrame) -> DataFrame:
    """Event columns of parsed event records, with parsed dates."""
    return rec.select(
        "uploaded_at",
        "page",
        "file_name",
        "fetch_id",
        "position",
        F.col("record.id").alias("id"),
        F.col("record.title").alias("title"),
        F.col("record.description").alias("description"),
        F.col("record.start").alias("start"),
        F.col("record.end").alias("end"),
        F.col("record.characters").alias("characters"),
        parse_event_date(F.col("record.start")).alias("start_date"),
        parse_event_date(F.col("record.end")).alias("end_date"),
    )


def event_entries(event_pages: DataFrame, ts: int | None) -> DataFrame:
    """One row per record of the current event listing pages, repeats kept."""
    return event_columns(used_records(event_pages, EVENT_RECORD, ts))


def embedded_members(entries: DataFrame) -> DataFrame:
    """One row per embedded roster item of event entries (see below)."""
    items = entries.select(
        "uploaded_at",
        F.col("id").alias("event_id"),
        F.posexplode(F.col("characters.items")).alias("position", "item"),
    )
    return items.select(
        "uploaded_at",
        "event_id",
        F.col("item.name").alias("character_name"),
        id_after(F.col("item.resourceURI")).alias("character_id"),
        F.col("position").cast("int").alias("position"),
    )


def event_member_entries(event_pages: DataFrame, ts: int | None) -> DataFrame:
    """One row per embedded roster item of every event record.

    ``event_id``, ``character_name`` as given, ``character_id`` the digits
    right after the first ``characters/`` of the item's URI (null if none),
    ``position`` the item's index.  Records with no items give no rows.
    """
    return embedded_members(event_entries(event_pages, ts))


def roster_columns(rec: DataFrame) -> DataFrame:
    """Member rows of parsed roster records; the event id and page number
    come from the landed file name ``char_events_<event_id>_<page>.json``."""
    return rec.select(
        "uploaded_at",
        roster_file_event_id("file_name").alias("event_id"),
        roster_file_page("file_name").alias("page"),
        F.col("position").cast("int").alias("position"),
        F.col("record.id").alias("character_id"),
        F.col("record.name").alias("character_name"),
    )


def roster_page_members(roster_pages: DataFrame, ts: int | None) -> DataFrame:
    """One row per member record of the current overflow roster pages;
    attempts stored twice count once."""
    return roster_columns(used_records(roster_pages, ROSTER_RECORD, ts, keep=("uploaded_at", "file_name"), copies=True))


def choose_members(embedded: DataFrame, overflow: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Chosen rosters from embedded and overflow member rows (both with
    ``uploaded_at, event_id, character_name, character_id``); ``hot`` lists
    events with very many overflow rows, joined by broadcast."""
    embedded = embedded.select("uploaded_at", "event_id", *MEMBER_FIELDS)
    overflow = overflow.select("uploaded_at", "event_id", *MEMBER_FIELDS)
    kept_embedded, kept_overflow = prefer_override(embedded, overflow, ["uploaded_at", "event_id"], hot=hot)
    return kept_embedded.withColumn("source", F.lit("embedded")).unionByName(
        kept_overflow.withColumn("source", F.lit("overflow"))
    )


def chosen_members(event_pages: DataFrame, roster_pages: DataFrame, ts: int | None) -> DataFrame:
    """Flat chosen rosters: ``event_id, character_name, character_id, source``
    (plus ``uploaded_at``; ``ts=None`` covers every snapshot).

    An event's overflow members replace its embedded ones when it has both,
    even when the overflow roster is incomplete; overflow pages of events
    with no embedded member are ignored.  Repeats are kept.
    """
    return choose_members(event_member_entries(event_pages, ts), roster_page_members(roster_pages, ts))


def event_rosters(event_pages: DataFrame, roster_pages: DataFrame, ts: int) -> DataFrame:
    """One row per event with embedded members: both member lists and the
    chosen roster, each sorted by name then id (nulls first), repeats kept."""
    embedded = nest(event_member_entries(event_pages, ts), "event_id", MEMBER_FIELDS, "embedded")
    overflow = nest(roster_page_members(roster_pages, ts), "event_id", MEMBER_FIELDS, "overflow")
    both = embedded.join(overflow, "event_id", "left")
    return both.select(
        "event_id",
        "embedded",
        "overflow",
        F.coalesce("overflow", "embedded").alias("roster"),
        F.when(F.col("overflow").isNotNull(), F.lit("overflow")).otherwise(F.lit("embedded")).alias("source"),
    )


def nested_rosters(members: DataFrame) -> DataFrame:
    """One row per (snapshot, event) with its members as a sorted array."""
    return members.groupBy("uploaded_at", F.col("event_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(*MEMBER_FIELDS))).alias("roster")
    )


def silver_events(event_pages: DataFrame, roster_pages: DataFrame, ts: int, run_date=None) -> DataFrame:
    """The silver event table of snapshot ``ts``: one row per event record
    (repeats kept) with its chosen roster, or null when it has no member."""
    rosters = nested_rosters(chosen_members(event_pages, roster_pages, ts))
    entries = event_entries(event_pages, ts)
    return entries.join(rosters, ["uploaded_at", "id"], "left").select(
        "id", "title", "description", "roster", "start_date", "end_date",
        run_date_col(run_date).alias("run_date"),
    )


def bridge_rows(entries: DataFrame, members: DataFrame, with_snapshot: bool = False,
                hot: DataFrame | None = None) -> DataFrame:
    """Membership rows from event entries and chosen member rows.

    Events with very many members (the crossover event) are joined to their
    entry rows by broadcast, the rest by a shuffle join; ``hot`` may pass
    those events when they are already known.
    """
    dates = entries.select("uploaded_at", F.col("id").alias("event_id"), "start_date", "end_date")
    joined = split_hot_join(members, dates, ["uploaded_at", "event_id"], hot=hot)
    return joined.select(
        *(["uploaded_at"] if with_snapshot else []),
        "event_id",
        "character_id",
        "character_name",
        "start_date",
        "end_date",
        days_between("start_date", "end_date").alias("event_days"),
    )


def event_character_bridge(event_pages: DataFrame, roster_pages: DataFrame, ts: int | None,
                           with_snapshot: bool = False) -> DataFrame:
    """One membership row per roster entry of each silver event row.

    Computed from the flat chosen members, which equals exploding the
    silver ``roster`` arrays: repeated members and repeated event rows both
    multiply, events without members give none.  ``event_days`` is the day
    difference of the dates, ignoring time of day.  ``with_snapshot`` keeps
    ``uploaded_at`` (for ``ts=None``, every snapshot).
    """
    entries = event_entries(event_pages, ts).select("uploaded_at", "id", "start_date", "end_date", "characters")
    return bridge_rows(entries, choose_members(embedded_members(entries), roster_page_members(roster_pages, ts)),
                       with_snapshot)


# ---------------------------------------------------------------- jobs
# Each job reads the landing tables stored as ``<tables_dir>/<name>.parquet``
# and returns its result; ``ts`` defaults to the newest snapshot holding
# both character and event pages.


def _ts(spark, tables_dir, ts):
    from arclake.sources.tables import default_snapshot

    return default_snapshot(spark, tables_dir) if ts is None else ts


def silver_characters_job(spark, tables_dir: str, ts: int | None = None, run_date=None) -> DataFrame:
    """Silver characters of one snapshot."""
    from arclake.sources.tables import load

    return silver_characters(load(spark, tables_dir, "character_pages"), _ts(spark, tables_dir, ts), run_date)


def silver_events_job(spark, tables_dir: str, ts: int | None = None, run_date=None) -> DataFrame:
    """Silver events of one snapshot, with their chosen rosters."""
    from arclake.sources.tables import load

    entries, chosen, _ = parsed_events(load(spark, tables_dir, "event_pages"),
                                       load(spark, tables_dir, "roster_pages"), _ts(spark, tables_dir, ts))
    return silver_events_from(entries, chosen, run_date)


def event_member_entries_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Embedded roster items of one snapshot's event records."""
    from arclake.sources.tables import load

    return event_member_entries(load(spark, tables_dir, "event_pages"), _ts(spark, tables_dir, ts)).select(
        "event_id", "character_name", "character_id", "position"
    )


def roster_page_members_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Member rows of one snapshot's overflow roster pages."""
    from arclake.sources.tables import load

    return roster_page_members(load(spark, tables_dir, "roster_pages"), _ts(spark, tables_dir, ts)).select(
        "event_id", "page", "position", "character_id", "character_name"
    )


def event_rosters_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Embedded, overflow and chosen rosters per event of one snapshot."""
    from arclake.sources.tables import load

    return event_rosters(load(spark, tables_dir, "event_pages"), load(spark, tables_dir, "roster_pages"),
                         _ts(spark, tables_dir, ts))


def parsed_events(event_pages: DataFrame, roster_pages: DataFrame, ts: int | None,
                  columns: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(entries, chosen, hot)``: event entries, chosen member rows and the
    events with very many members, with each page table parsed exactly once.

    Choosing rosters reads the member rows several times (keys for the
    override, then the kept rows), so the parsed event entries (only
    ``columns`` of them, when given) and the narrow embedded and overflow
    member rows are checkpointed once.
    """
    from arclake.session import materialize

    entries = event_entries(event_pages, ts)
    if columns is not None:
        entries = entries.select(*columns)
    entries = materialize(entries)
    members = materialize(
        embedded_members(entries).select("uploaded_at", "event_id", *MEMBER_FIELDS, F.lit(False).alias("overflow"))
        .unionByName(roster_page_members(roster_pages, ts).select("uploaded_at", "event_id", *MEMBER_FIELDS,
                                                                  F.lit(True).alias("overflow")))
    )
    hot = known_hot_keys(members, ["uploaded_at", "event_id"])
    chosen = choose_members(members.where(~F.col("overflow")), members.where(F.col("overflow")), hot)
    return entries, chosen, hot


def materialized_bridge(event_pages: DataFrame, roster_pages: DataFrame, ts: int | None,
                        with_snapshot: bool = False) -> DataFrame:
    """The membership bridge with each page table parsed exactly once; the
    bridge itself is a cheap join over the checkpointed parsed rows."""
    entries, chosen, hot = parsed_events(event_pages, roster_pages, ts,
                                         ("uploaded_at", "id", "start_date", "end_date", "characters"))
    return bridge_rows(entries, chosen, with_snapshot, hot)


def silver_events_from(entries: DataFrame, chosen: DataFrame, run_date=None) -> DataFrame:
    """Silver event rows from parsed entries and chosen member rows."""
    rosters = nested_rosters(chosen)
    return entries.join(rosters, ["uploaded_at", "id"], "left").select(
        "id", "title", "description", "roster", "start_date", "end_date",
        run_date_col(run_date).alias("run_date"),
    )


def bridge_of(spark, tables_dir: str, ts: int) -> DataFrame:
    """The membership bridge of one snapshot, each page table parsed once."""
    from arclake.sources.tables import load

    return materialized_bridge(load(spark, tables_dir, "event_pages"), load(spark, tables_dir, "roster_pages"), ts)


def event_character_bridge_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Membership rows (one per roster entry) of one snapshot."""
    return bridge_of(spark, tables_dir, _ts(spark, tables_dir, ts))
