"""Data-quality jobs over one snapshot's silver rows.

They expose what the API's claims and the landed rows disagree on:
truncated or incomplete rosters, repeated or orphaned members, namesakes
and renamed characters, bad resource URIs, listing drift and bad dates.
All are joins and grouped aggregates on flat member rows; none gathers a
roster into one array or one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.functions.dates import epoch_day
from arclake.functions.ids import id_after, is_clean_id_uri
from arclake.operators.similar_strings import similar_strings
from arclake.session import materialize


def roster_completeness(entries: DataFrame, embedded: DataFrame, overflow: DataFrame) -> DataFrame:
    """Per event of the listing: claimed roster size against embedded and
    fetched overflow members, and how many members are still missing."""
    claimed = entries.groupBy(F.col("id").alias("event_id")).agg(
        F.max("characters.available").alias("available")
    )
    emb = embedded.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("embedded"), F.count_distinct("character_id").alias("embedded_distinct")
    )
    ovf = overflow.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("overflow_records"), F.count_distinct("character_id").alias("overflow_distinct")
    )
    out = claimed.where(F.col("event_id").isNotNull()).join(emb, "event_id", "left").join(ovf, "event_id", "left")
    overflow_records = F.coalesce("overflow_records", F.lit(0))
    overflow_distinct = F.coalesce("overflow_distinct", F.lit(0))
    return out.select(
        "event_id",
        "available",
        F.coalesce("embedded", F.lit(0)).cast("bigint").alias("embedded"),
        overflow_records.cast("bigint").alias("overflow_records"),
        overflow_distinct.cast("bigint").alias("overflow_distinct"),
        F.when(overflow_records > 0, F.col("available") - overflow_distinct)
        .otherwise(F.col("available") - F.coalesce("embedded_distinct", F.lit(0)))
        .cast("bigint")
        .alias("missing"),
        (F.col("available") > 20).alias("needs_overflow"),
    )


def duplicate_roster_members(bridge: DataFrame) -> DataFrame:
    """(event, character) pairs listed more than once in the chosen rosters
    of an event's rows, with the number of entries."""
    return (
        bridge.where(F.col("character_id").isNotNull())
        .groupBy("event_id", "character_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_roster_members(bridge: DataFrame, characters: DataFrame) -> DataFrame:
    """Roster members missing from the character listing, with the names
    they go by and the number of their events."""
    members = bridge.where(F.col("character_id").isNotNull())
    listed = characters.select(F.col("id").alias("character_id")).where(F.col("character_id").isNotNull()).distinct()
    orphans = members.join(listed, "character_id", "left_anti")
    return orphans.groupBy("character_id").agg(
        F.array_sort(F.collect_set("character_name")).alias("names"),
        F.count_distinct("event_id").alias("events"),
    )


def characters_without_events(characters: DataFrame, bridge: DataFrame) -> DataFrame:
    """Listed characters in no roster, with the event count they claim."""
    listed = characters.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("events_available").alias("events_available")
    )
    members = bridge.select(F.col("character_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return listed.join(members, "id", "left_anti")


def name_collisions(characters: DataFrame) -> DataFrame:
    """Name keys (NFKC, trimmed, spacing collapsed, case-folded) shared by
    two or more distinct ids."""
    from arclake.functions.names import name_key

    names = characters.select("id", "name").where(F.col("name").isNotNull()).distinct()
    keyed = names.select("id", name_key("name").alias("name_key")).where(F.col("id").isNotNull())
    groups = keyed.groupBy("name_key").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return groups.select("name_key", "ids", F.size("ids").cast("bigint").alias("id_count")).where(
        F.col("id_count") >= 2
    )


def similar_names(characters: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different name keys (as in :func:`name_collisions`) at most
    ``max_edits`` changed letters apart, and how many ids have each."""
    from arclake.functions.names import name_key

    names = characters.select("id", "name").dropna().distinct()
    keyed = names.select("id", name_key("name").alias("name")).groupBy("name").agg(F.count_distinct("id").alias("ids"))
    keyed = materialize(keyed)
    pairs = similar_strings(keyed, "name", max_edits)
    ids = lambda side: keyed.select(F.col("name").alias(side), F.col("ids").alias(f"ids_{side}"))
    return pairs.join(ids("a"), "a").join(ids("b"), "b").select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "edits", "ids_a", "ids_b"
    )


def id_name_variants(characters: DataFrame, embedded: DataFrame, overflow: DataFrame) -> DataFrame:
    """Ids seen under two or more exact names across the listing, embedded
    roster items and roster pages."""
    names = reduce(
        lambda a, b: a.unionByName(b),
        [
            characters.select(F.col("id").alias("character_id"), F.col("name").alias("character_name")),
            embedded.select("character_id", "character_name"),
            overflow.select("character_id", "character_name"),
        ],
    )
    groups = (
        names.where(F.col("character_id").isNotNull() & F.col("character_name").isNotNull())
        .groupBy("character_id")
        .agg(F.array_sort(F.collect_set("character_name")).alias("names"))
    )
    return groups.select("character_id", "names", F.size("names").cast("bigint").alias("variant_count")).where(
        F.col("variant_count") >= 2
    )


def events_available_reconciliation(characters: DataFrame, bridge: DataFrame) -> DataFrame:
    """Characters whose claimed event count is unknown or differs from the
    number of distinct events whose roster holds them."""
    claimed = characters.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("events_available").alias("claimed"))
    found = (
        bridge.where(F.col("character_id").isNotNull())
        .groupBy(F.col("character_id").alias("id"))
        .agg(F.count_distinct("event_id").alias("found"))
    )
    out = claimed.join(found, "id", "left").select(
        "id", "claimed", F.coalesce("found", F.lit(0)).cast("bigint").alias("found")
    )
    return out.where(F.col("claimed").isNull() | (F.col("claimed") != F.col("found"))).select(
        "id", "claimed", "found", (F.col("claimed") - F.col("found")).alias("difference")
    )


def unparsable_member_uris(entries: DataFrame) -> DataFrame:
    """Embedded roster items whose URI does not end in ``characters/<digits>``."""
    items = entries.select(F.col("id").alias("event_id"), F.posexplode("characters.items").alias("position", "item"))
    uri = F.col("item.resourceURI")
    return items.where(~is_clean_id_uri(uri)).select(
        "event_id",
        F.col("position").cast("int").alias("position"),
        F.col("item.name").alias("character_name"),
        uri.alias("resource_uri"),
        id_after(uri).alias("extracted_id"),
    )


def listing_repeats(character_entries: DataFrame) -> DataFrame:
    """Character ids occurring more than once in one snapshot's listing,
    with the pages that hold them."""
    return (
        character_entries.groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("page")).alias("pages"))
        .where(F.col("occurrences") > 1)
        .select("id", "occurrences", F.col("pages").cast("array<int>"))
    )


def event_date_quality(entries: DataFrame, ts: int) -> DataFrame:
    """Each event record's start and end texts with the first problem found:
    ``missing``, ``unparsable``, ``reversed``, ``after_snapshot`` or ``ok``."""
    snapshot_day = epoch_day(F.lit(int(ts)))
    start, end = F.col("start_date"), F.col("end_date")
    issue = (
        F.when(F.col("start").isNull() | F.col("end").isNull(), F.lit("missing"))
        .when(start.isNull() | end.isNull(), F.lit("unparsable"))
        .when(end < start, F.lit("reversed"))
        .when(end > snapshot_day, F.lit("after_snapshot"))
        .otherwise(F.lit("ok"))
    )
    return entries.select(
        "id",
        F.col("start").alias("start_raw"),
        F.col("end").alias("end_raw"),
        "start_date",
        "end_date",
        issue.alias("issue"),
    )


# ---------------------------------------------------------------- jobs


def _snap(spark, tables_dir, ts):
    from arclake.plans.silver import _ts

    return _ts(spark, tables_dir, ts)


def _load(spark, tables_dir, name):
    from arclake.sources.tables import load

    return load(spark, tables_dir, name)


def roster_completeness_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Claimed against landed roster sizes per event."""
    from arclake.plans.silver import event_entries, event_member_entries, roster_page_members

    ts = _snap(spark, tables_dir, ts)
    ev, ro = _load(spark, tables_dir, "event_pages"), _load(spark, tables_dir, "roster_pages")
    return roster_completeness(event_entries(ev, ts), event_member_entries(ev, ts), roster_page_members(ro, ts))


def duplicate_roster_members_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Members listed more than once in one event's chosen roster."""
    from arclake.plans.silver import bridge_of

    return duplicate_roster_members(bridge_of(spark, tables_dir, _snap(spark, tables_dir, ts)))


def orphan_roster_members_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Roster members missing from the character listing."""
    from arclake.plans.silver import bridge_of, silver_characters

    ts = _snap(spark, tables_dir, ts)
    return orphan_roster_members(bridge_of(spark, tables_dir, ts),
                                 silver_characters(_load(spark, tables_dir, "character_pages"), ts))


def characters_without_events_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Listed characters that belong to no roster."""
    from arclake.plans.silver import bridge_of, silver_characters

    ts = _snap(spark, tables_dir, ts)
    return characters_without_events(silver_characters(_load(spark, tables_dir, "character_pages"), ts),
                                     bridge_of(spark, tables_dir, ts))


def name_collisions_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Names shared by different ids after normalisation."""
    from arclake.plans.silver import silver_characters
    from arclake.session import ship_package

    ship_package(spark)
    ts = _snap(spark, tables_dir, ts)
    return name_collisions(silver_characters(_load(spark, tables_dir, "character_pages"), ts))


def id_name_variants_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Ids that appear under more than one exact name."""
    from arclake.plans.silver import event_member_entries, roster_page_members, silver_characters

    ts = _snap(spark, tables_dir, ts)
    return id_name_variants(silver_characters(_load(spark, tables_dir, "character_pages"), ts),
                            event_member_entries(_load(spark, tables_dir, "event_pages"), ts),
                            roster_page_members(_load(spark, tables_dir, "roster_pages"), ts))


def events_available_reconciliation_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Claimed event counts that disagree with the rosters."""
    from arclake.plans.silver import bridge_of, silver_characters

    ts = _snap(spark, tables_dir, ts)
    return events_available_reconciliation(silver_characters(_load(spark, tables_dir, "character_pages"), ts),
                                           bridge_of(spark, tables_dir, ts))


def unparsable_member_uris_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Embedded roster items without a clean character id in their URI."""
    from arclake.plans.silver import event_entries

    return unparsable_member_uris(event_entries(_load(spark, tables_dir, "event_pages"), _snap(spark, tables_dir, ts)))


def listing_repeats_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Character ids repeated in one snapshot's listing."""
    from arclake.plans.silver import character_entries

    return listing_repeats(character_entries(_load(spark, tables_dir, "character_pages"), _snap(spark, tables_dir, ts)))


def event_date_quality_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Event date texts classified by their first problem."""
    from arclake.plans.silver import event_entries

    ts = _snap(spark, tables_dir, ts)
    return event_date_quality(event_entries(_load(spark, tables_dir, "event_pages"), ts), ts)


def event_date_quarantine_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Event records whose dates have a problem, kept aside for review."""
    return event_date_quality_job(spark, tables_dir, ts).where(F.col("issue") != "ok")


def empty_character_pages_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Landed character pages of one snapshot whose current response
    yields no record (reported after building silver characters)."""
    from arclake.plans.silver import pages_without_records

    return pages_without_records(_load(spark, tables_dir, "character_pages"), _snap(spark, tables_dir, ts))


def similar_names_job(spark, tables_dir: str, ts: int | None = None, max_edits: int = 2) -> DataFrame:
    """Names of one snapshot that are nearly but not quite equal."""
    from arclake.plans.silver import silver_characters
    from arclake.session import ship_package

    ship_package(spark)
    return similar_names(silver_characters(_load(spark, tables_dir, "character_pages"), _snap(spark, tables_dir, ts)), max_edits)
