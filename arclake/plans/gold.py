"""Gold layer: rankings and yearly activity over one snapshot.

Q1 ``top_profile``, Q2 ``active_characters_per_year`` and Q3
``top_activity_per_year`` are the daily outputs; the rest are the steps and
chart shapes around them.  Each takes silver DataFrames (characters and the
flat membership bridge) so callers can build them once and reuse them.

The top-k list is at most k rows, so it is the only side ever broadcast;
the bridge is never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.functions.dates import years_touched
from arclake.operators.aggregates import binned_sum, distinct_by, metrics_long as unpivot_metrics
from arclake.operators.ranking import restrict_to, top_k
from arclake.operators.spans import expand_years
from arclake.plans.silver import COUNTERS


def top_characters(characters: DataFrame, k: int = 10) -> DataFrame:
    """The k silver character rows first by comics available (descending,
    nulls last), then id, name and the other counters ascending, numbered
    by ``rank``.  Repeated rows of one id can take several places."""
    order = [
        F.col("comics_available").desc_nulls_last(),
        F.col("id").asc_nulls_first(),
        F.col("name").asc_nulls_first(),
        F.col("events_available").asc_nulls_first(),
        F.col("stories_available").asc_nulls_first(),
        F.col("series_available").asc_nulls_first(),
    ]
    best = top_k(characters.select("id", "name", *COUNTERS), order, k)
    return best.select(F.col("rank").cast("int"), "id", "name", *COUNTERS)


def top_member_bridge(bridge: DataFrame, top: DataFrame) -> DataFrame:
    """Bridge rows of the top characters (all columns, repeats kept)."""
    return restrict_to(bridge, top, "character_id", "id")


def top_profile(top: DataFrame, bridge: DataFrame) -> DataFrame:
    """Q1: each top row's four counters with the total event days of every
    (id, name) group of its membership rows.

    A top id under two names gives two rows; a top row with no membership
    keeps one row with null name, id and total.  Days of overlapping events
    and repeated members count in full.
    """
    groups = (
        top_member_bridge(bridge, top)
        .groupBy("character_id", "character_name")
        .agg(F.sum("event_days").alias("total_event_days"))
    )
    joined = top.join(groups, top.id == groups.character_id, "left")
    return joined.select(
        "character_name",
        "character_id",
        *COUNTERS,
        F.col("total_event_days").cast("bigint"),
    )


def dated(bridge: DataFrame) -> DataFrame:
    """Bridge rows whose start and end dates are both known."""
    return bridge.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())


def span_years(bridge: DataFrame) -> DataFrame:
    """One row per dated bridge row and calendar year its span touches."""
    return expand_years(dated(bridge), "start_date", "end_date").select(
        "event_id", "character_id", "character_name", F.col("event_year").cast("int")
    )


def active_characters_per_year(bridge: DataFrame) -> DataFrame:
    """Q2: distinct characters per calendar year touched by their events.

    All roster members count, also those missing from the character
    listing; years no member touches have no row; future years stay.
    """
    years = span_years(bridge)
    return distinct_by(years, ["event_year"], "character_id", "distinct_characters").orderBy("event_year")


def top_activity_per_year(top: DataFrame, bridge: DataFrame) -> DataFrame:
    """Q3: distinct events per top character name and calendar year.

    Names compare exactly: namesakes among the top ids merge and spelling
    variants of one id split.
    """
    years = span_years(top_member_bridge(bridge, top))
    return distinct_by(years, ["character_name", "event_year"], "event_id", "distinct_events").orderBy(
        "character_name", "event_year"
    )


def decade_heatmap(activity: DataFrame, width: int = 10) -> DataFrame:
    """Q3's yearly counts summed per character and decade (event-years)."""
    return binned_sum(activity, "character_name", "event_year", "distinct_events", width,
                      bin_name="year_bin", sum_name="event_years")


def metrics_long(profile: DataFrame) -> DataFrame:
    """Q1's four counters as ``(character_name, character_id, metric, value)``."""
    return unpivot_metrics(profile, ["character_name", "character_id"], list(COUNTERS))


def member_stats(bridge: DataFrame) -> DataFrame:
    """Per (character id, name): distinct events, their ids, the distinct
    years touched and the total event days, over all characters.

    Sets are deduplicated map-side (``collect_set`` partial aggregation);
    spans are collected as whole year arrays, so each distinct span is
    expanded once per group rather than once per membership row.
    """
    stats = bridge.groupBy("character_id", "character_name").agg(
        F.array_sort(F.collect_set("event_id")).alias("event_ids"),
        F.collect_set(years_touched("start_date", "end_date")).alias("spans"),
        F.sum("event_days").alias("total_event_days"),
    )
    return stats.select(
        "character_id",
        "character_name",
        F.size("event_ids").cast("bigint").alias("event_count"),
        "event_ids",
        F.array_sort(F.array_distinct(F.flatten("spans"))).cast("array<int>").alias("event_years"),
        F.col("total_event_days").cast("bigint"),
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark, tables_dir: str, ts: int | None, k: int | None = None):
    from arclake.plans.silver import _ts, bridge_of, silver_characters
    from arclake.session import materialize
    from arclake.sources.tables import load

    ts = _ts(spark, tables_dir, ts)
    bridge = bridge_of(spark, tables_dir, ts)
    if k is None:
        return ts, bridge, None
    # The k top rows are read twice (restricting the bridge, then the
    # profile join); materialise them so the listing is parsed once.
    top = materialize(top_characters(silver_characters(load(spark, tables_dir, "character_pages"), ts), k))
    return ts, bridge, top


def top_characters_job(spark, tables_dir: str, ts: int | None = None, k: int = 10) -> DataFrame:
    """The top-k characters of one snapshot by comics available."""
    from arclake.plans.silver import _ts, silver_characters
    from arclake.sources.tables import load

    chars = silver_characters(load(spark, tables_dir, "character_pages"), _ts(spark, tables_dir, ts))
    return top_characters(chars, k)


def top_profile_job(spark, tables_dir: str, ts: int | None = None, k: int = 10) -> DataFrame:
    """Gold Q1 of one snapshot."""
    _, bridge, top = _inputs(spark, tables_dir, ts, k)
    return top_profile(top, bridge)


def active_characters_per_year_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Gold Q2 of one snapshot."""
    _, bridge, _ = _inputs(spark, tables_dir, ts)
    return active_characters_per_year(bridge)


def top_activity_per_year_job(spark, tables_dir: str, ts: int | None = None, k: int = 10) -> DataFrame:
    """Gold Q3 of one snapshot."""
    _, bridge, top = _inputs(spark, tables_dir, ts, k)
    return top_activity_per_year(top, bridge)


def decade_heatmap_job(spark, tables_dir: str, ts: int | None = None, k: int = 10) -> DataFrame:
    """Q3 binned into decades, for the character-by-decade heatmap."""
    return decade_heatmap(top_activity_per_year_job(spark, tables_dir, ts, k))


def metrics_long_job(spark, tables_dir: str, ts: int | None = None, k: int = 10) -> DataFrame:
    """Q1's counters in long form, for the grouped bar chart."""
    return metrics_long(top_profile_job(spark, tables_dir, ts, k))


def member_stats_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Per-character event statistics over all characters of one snapshot."""
    _, bridge, _ = _inputs(spark, tables_dir, ts)
    return member_stats(bridge)


def span_years_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Membership rows expanded to the calendar years of their events."""
    _, bridge, _ = _inputs(spark, tables_dir, ts)
    return span_years(bridge)


def top_member_bridge_job(spark, tables_dir: str, ts: int | None = None, k: int = 10) -> DataFrame:
    """Membership rows of the top-k characters."""
    _, bridge, top = _inputs(spark, tables_dir, ts, k)
    return top_member_bridge(bridge, top)


# ---------------------------------------------------------------- refresh

#: Outputs of a snapshot refresh, in the order they are written.
REFRESH_OUTPUTS = ("silver_characters", "silver_events", "top_profile", "active_characters_per_year",
                   "top_activity_per_year")


def refresh(spark, pages: dict[str, DataFrame], ts: int, out_root: str, run_date=None, k: int = 10) -> DataFrame:
    """Daily refresh of one snapshot from its landed pages.

    Writes silver characters and events, the flat member table, and gold
    Q1 to Q3 for ``ts`` below ``out_root``, each replacing only that
    snapshot.  Gold reads the written silver tables back, so each page body
    is parsed once and a rerun after a stop rewrites the same data.
    Returns ``(output, uploaded_at, row_count)`` counted from what was
    written.
    """
    from arclake.plans.membership import MEMBERS_TABLE, bridge_from_tables, silver_members
    from arclake.plans.silver import parsed_events, silver_characters, silver_events_from
    from arclake.sources.storage import read_snapshot, write_snapshot

    write_snapshot(silver_characters(pages["character_pages"], ts, run_date), out_root, "silver_characters", ts)
    entries, chosen, _ = parsed_events(pages["event_pages"], pages["roster_pages"], ts)
    write_snapshot(silver_events_from(entries, chosen, run_date), out_root, "silver_events", ts)
    write_snapshot(silver_members(chosen), out_root, MEMBERS_TABLE, ts)

    chars = read_snapshot(spark, out_root, "silver_characters", ts)
    bridge = bridge_from_tables(read_snapshot(spark, out_root, "silver_events", ts), read_snapshot(spark, out_root, MEMBERS_TABLE, ts))
    top = top_characters(chars, k)
    write_snapshot(top_profile(top, bridge), out_root, "top_profile", ts)
    write_snapshot(active_characters_per_year(bridge), out_root, "active_characters_per_year", ts)
    write_snapshot(top_activity_per_year(top, bridge), out_root, "top_activity_per_year", ts)

    counts = [
        read_snapshot(spark, out_root, name, ts).groupBy().count().select(
            F.lit(name).alias("output"), F.lit(int(ts)).cast("bigint").alias("uploaded_at"),
            F.col("count").cast("bigint").alias("row_count"),
        )
        for name in REFRESH_OUTPUTS
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def refresh_snapshot_job(spark, tables_dir: str, ts: int | None = None, run_date=None, k: int = 10,
                         out_root: str | None = None) -> DataFrame:
    """Refresh one snapshot from the landing tables into ``out_root``
    (default: a fresh folder below the session's checkpoint folder)."""
    from arclake.plans.silver import _ts
    from arclake.session import work_dir
    from arclake.sources.tables import PAGE_TABLES, load

    ts = _ts(spark, tables_dir, ts)
    pages = {name: load(spark, tables_dir, name) for name in PAGE_TABLES}
    return refresh(spark, pages, ts, out_root or work_dir(spark, "refresh"), run_date, k)


def refresh_from_api(spark, fetch_runs: DataFrame, ts: int, transport, landing_root: str, out_root: str,
                     run_date=None, k: int = 10, policy=None, partitions: int | None = None) -> DataFrame:
    """The whole daily flow for snapshot ``ts``: fetch and land the
    character listing, the event listing and the overflow rosters with the
    latest probed runs of ``ts``, then refresh silver and gold from the
    landed pages.  Every stage writes before the next reads, so a rerun
    after a stop starts from the landed data of the finished stages.

    For a new snapshot ``fetch_runs`` can be :func:`arclake.plans.ingest.start_runs`
    of its listing URLs and keys.
    """
    from arclake.plans.ingest import fetch_character_pages, fetch_event_pages
    from arclake.plans.landing import latest_runs
    from arclake.sources.storage import read_snapshot

    runs = {
        r.endpoint: r.run_id
        for r in latest_runs(fetch_runs.where(F.col("uploaded_at") == F.lit(int(ts)).cast("bigint")),
                             with_probe=True).collect()
    }
    missing = {"characters", "events"} - set(runs)
    if missing:
        raise ValueError(f"snapshot {ts} has no probed run for {sorted(missing)}")
    fetch_character_pages(spark, fetch_runs, runs["characters"], transport, landing_root, policy, partitions)
    fetch_event_pages(spark, fetch_runs, runs["events"], transport, landing_root, policy, partitions)

    def page_table(dataset: str) -> DataFrame:
        landed = read_snapshot(spark, landing_root, dataset, ts)
        return landed.select("fetch_id", "uploaded_at", "page", F.col("offset").alias("request_offset"),
                             F.col("limit").alias("request_limit"), "fetched_at", "http_status", "file_name", "body")

    pages = {"character_pages": page_table("characters"), "event_pages": page_table("events"),
             "roster_pages": page_table("event_characters")}
    return refresh(spark, pages, ts, out_root, run_date, k)
