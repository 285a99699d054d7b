"""Activity over time and popularity rankings of one snapshot.

Yearly activity is counted from span rows (one row per membership and
calendar year); distinct counts are planned by Spark as a partial
aggregate on (group, value), so duplicates disappear map-side and a hot
year is spread over tasks by the value's hash before its final count.
The approximate variants use HyperLogLog++ and the Greenwald-Khanna
quantile sketch, whose partial states merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arclake.functions.dates import years_touched
from arclake.operators.concurrency import concurrency
from arclake.plans.gold import dated, span_years
from arclake.plans.silver import COUNTERS
from arclake.session import materialize, work_dir
from arclake.sources.storage import read_snapshot, write_snapshot

#: Roster size buckets of the event size histogram, as (label, low, high).
SIZE_BUCKETS = (("0", 0, 0), ("1-20", 1, 20), ("21-100", 21, 100), ("101-1000", 101, 1000), ("1001+", 1001, None))


def active_events_per_year(events: DataFrame) -> DataFrame:
    """Per calendar year: distinct dated events active in it, and how many
    of those have members.

    ``events`` has ``id, start_date, end_date, has_members`` (one row per
    silver event row)."""
    ev = events.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    years = ev.select("id", "has_members", F.explode(years_touched("start_date", "end_date")).alias("event_year"))
    return years.groupBy(F.col("event_year").cast("int").alias("event_year")).agg(
        F.count_distinct("id").alias("distinct_events"),
        F.count_distinct(F.when(F.col("has_members"), F.col("id"))).alias("with_members"),
    )


def event_sizes(event_members: DataFrame, events: DataFrame) -> DataFrame:
    """Roster size of every silver event row from flat member rows: each
    event row counts its chosen members (0 when it has none)."""
    sizes = event_members.groupBy("event_id").agg(F.count(F.lit(1)).alias("size"))
    return events.select(F.col("id").alias("event_id")).join(sizes, "event_id", "left").select(
        "event_id", F.coalesce("size", F.lit(0)).alias("size")
    )


def event_size_histogram(sizes: DataFrame) -> DataFrame:
    """Events and members per roster size bucket."""
    bucket = None
    for label, low, high in SIZE_BUCKETS:
        cond = F.col("size") >= low if high is None else F.col("size").between(low, high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return sizes.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("size").cast("bigint").alias("members")
    )


def character_activity_per_year(spans: DataFrame) -> DataFrame:
    """Distinct events per character id and calendar year (names ignored)."""
    return (
        spans.where(F.col("character_id").isNotNull())
        .groupBy("character_id", "event_year")
        .agg(F.count_distinct("event_id").alias("distinct_events"))
    )


def new_characters_per_year(spans: DataFrame) -> DataFrame:
    """Characters by the first year they appear in a dated event, with a
    running total.  The running sum runs over one row per year."""
    first = (
        spans.where(F.col("character_id").isNotNull())
        .groupBy("character_id")
        .agg(F.min("event_year").alias("first_year"))
    )
    per_year = first.groupBy("first_year").agg(F.count(F.lit(1)).alias("new_characters"))
    running = Window.orderBy("first_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        F.col("first_year").cast("int"),
        "new_characters",
        F.sum("new_characters").over(running).cast("bigint").alias("cumulative_characters"),
    )


def character_career_span(bridge: DataFrame) -> DataFrame:
    """Per character id: earliest start, latest end, active years, events."""
    members = bridge.where(F.col("character_id").isNotNull())
    stats = members.groupBy("character_id").agg(
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.count_distinct("event_id").alias("events"),
        F.collect_set(
            F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
                   years_touched("start_date", "end_date"))
        ).alias("spans"),
    )
    return stats.select(
        "character_id",
        "first_start",
        "last_end",
        F.size(F.array_distinct(F.flatten("spans"))).cast("bigint").alias("active_years"),
        "events",
    )


#: Counter values are ranked in ranges of 2^16, each by a task of its own.
RANGE_BITS = 16


def _value_ranks(values: DataFrame) -> DataFrame:
    """``value, rank`` of distinct numbers, the greatest first: the place
    within a range of values plus the number of values in greater ranges."""
    placed = values.withColumn("range", F.shiftright("value", RANGE_BITS))
    sizes = placed.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    # one row per range here
    greater = sizes.select("range", (F.sum("size").over(Window.orderBy(F.col("range").desc())) - F.col("size")).alias("greater"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.col("value").desc()))
    return placed.join(greater, "range").select("value", (F.col("greater") + place).alias("rank"))


def character_metric_ranks(characters: DataFrame) -> DataFrame:
    """Dense rank of every id on each counter (greatest value first).

    The distinct values of a counter are ranked and joined back by value, so
    the rows of the ids are never sorted in a single task.
    """
    from arclake.session import materialize

    per_id = materialize(characters.where(F.col("id").isNotNull()).groupBy("id").agg(*[F.max(c).alias(c) for c in COUNTERS]))
    out = per_id
    for counter in COUNTERS:
        ranks = _value_ranks(per_id.select(F.col(counter).alias("value")).where(F.col("value").isNotNull()).distinct())
        name = counter.replace("_available", "_rank")
        out = out.join(ranks.select(F.col("value").alias(counter), F.col("rank").cast("int").alias(name)), counter, "left")
    return out.select("id", *[c.replace("_available", "_rank") for c in COUNTERS])


def approx_active_characters_per_year(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Q2 with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    return spans.groupBy("event_year").agg(
        F.approx_count_distinct("character_id", rsd).alias("distinct_characters")
    )


#: Percentiles reported for the popularity distribution.
PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def approx_comics_quantiles(characters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of comics available (rank error 1/accuracy).

    The percentile sketch is built per task and merged, so the values never
    meet in one place.
    """
    sketch = characters.agg(
        F.percentile_approx("comics_available", list(PERCENTILES), accuracy).alias("values")
    )
    rows = F.array(*[F.struct(F.lit(p).cast("double").alias("p"), F.col("values")[i].cast("bigint").alias("value"))
                     for i, p in enumerate(PERCENTILES)])
    return sketch.select(F.inline(rows))


def approx_distinct_members_per_event(event_members: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate of distinct members per event with a roster, from sketches
    with 2^``precision`` cells, which count small rosters exactly.

    Estimated from the flat member rows, so the crossover event's roster is
    sketched by many tasks in parallel and merged.
    """
    return event_members.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("character_id", precision)).alias("members")
    )


def concurrent_events(events: DataFrame) -> DataFrame:
    """Stretches of days with the same number of events running, and whether
    it is the highest (``peak``).

    ``events`` has ``id, start_date, end_date``.  An event runs from the
    first to the last date in its rows with both dates; a reversed span
    covers the days between, too.
    """
    spans = events.where(F.col("id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).groupBy("id").agg(
        F.min(F.least("start_date", "end_date")).alias("first"), F.max(F.greatest("start_date", "end_date")).alias("last")
    )
    stretches = materialize(concurrency(spans, "first", "last").withColumnRenamed("spans", "events"))
    most = stretches.agg(F.max("events")).first()[0]
    return stretches.withColumn("peak", F.col("events") == F.lit(most).cast("bigint"))


#: Decade summaries keep 2**14 hashed ids.  Estimates then have a standard
#: error of less than 1% of the characters in either decade.
SKETCH_SIZE = 14


def decade_sketches(spans: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``decade, sketch``: a summary of each decade's characters, from which
    any union, intersection or difference of decades can be estimated.

    A summary has a fixed size (at most 128 KB by default) and is built in
    every task, so a character's repeats and busy decades cost nothing more.
    """
    decade = (F.floor(F.col("event_year") / 10) * 10).cast("int")
    rows = spans.where(F.col("character_id").isNotNull() & F.col("event_year").isNotNull())
    return rows.groupBy(decade.alias("decade")).agg(F.theta_sketch_agg("character_id", size).alias("sketch"))


def decade_overlap(sketches: DataFrame) -> DataFrame:
    """For each pair of decades, how many characters were active in both, only
    in the earlier and only in the later one: estimates from their summaries."""
    decades = [r["decade"] for r in sketches.select("decade").collect()]  # a thousand at most
    later = F.filter(F.array(*map(F.lit, decades)).cast("array<int>"), lambda decade: decade > F.col("decade_a"))
    first = sketches.select(F.col("decade").alias("decade_a"), F.col("sketch").alias("a"))
    second = sketches.select(F.col("decade").alias("decade_b"), F.col("sketch").alias("b"))
    pairs = first.withColumn("decade_b", F.explode(later)).join(second, "decade_b")
    count = F.theta_sketch_estimate
    return pairs.select(
        "decade_a", "decade_b", count(F.theta_intersection("a", "b")).alias("in_both"),
        count(F.theta_difference("a", "b")).alias("only_a"), count(F.theta_difference("b", "a")).alias("only_b"),
    )


# ---------------------------------------------------------------- jobs


def _snap(spark, tables_dir, ts):
    from arclake.plans.silver import _ts

    return _ts(spark, tables_dir, ts)


def _load(spark, tables_dir, name):
    from arclake.sources.tables import load

    return load(spark, tables_dir, name)


def _events_and_members(spark, tables_dir, ts):
    """Event entries and chosen members, each page table parsed once."""
    from arclake.plans.silver import parsed_events

    events, members, _ = parsed_events(
        _load(spark, tables_dir, "event_pages"), _load(spark, tables_dir, "roster_pages"), _snap(spark, tables_dir, ts),
        ("uploaded_at", "id", "start_date", "end_date", "characters"),
    )
    return events, members


def active_events_per_year_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Dated events, and those with members, per calendar year."""
    events, members = _events_and_members(spark, tables_dir, ts)
    with_members = members.select(F.col("event_id").alias("id")).distinct()
    flagged = events.select("id", "start_date", "end_date").join(with_members.withColumn("has_members", F.lit(True)), "id", "left")
    return active_events_per_year(flagged.fillna(False, ["has_members"]))


def event_size_histogram_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Roster size distribution of one snapshot's silver events."""
    events, members = _events_and_members(spark, tables_dir, ts)
    return event_size_histogram(event_sizes(members, events))


def character_activity_per_year_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Distinct events per character id and year."""
    from arclake.plans.silver import bridge_of

    return character_activity_per_year(span_years(bridge_of(spark, tables_dir, _snap(spark, tables_dir, ts))))


def new_characters_per_year_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Characters by first active year, with a running total."""
    from arclake.plans.silver import bridge_of

    return new_characters_per_year(span_years(bridge_of(spark, tables_dir, _snap(spark, tables_dir, ts))))


def character_career_span_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Career span and event count per character."""
    from arclake.plans.silver import bridge_of

    return character_career_span(bridge_of(spark, tables_dir, _snap(spark, tables_dir, ts)))


def character_metric_ranks_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Dense ranks of every character on its four counters."""
    from arclake.plans.silver import silver_characters

    return character_metric_ranks(silver_characters(_load(spark, tables_dir, "character_pages"),
                                                    _snap(spark, tables_dir, ts)))


def approx_active_characters_per_year_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Gold Q2 with approximate distinct counts."""
    from arclake.plans.silver import bridge_of

    return approx_active_characters_per_year(span_years(bridge_of(spark, tables_dir, _snap(spark, tables_dir, ts))))


def approx_comics_quantiles_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Approximate percentiles of comics available."""
    from arclake.plans.silver import silver_characters

    return approx_comics_quantiles(silver_characters(_load(spark, tables_dir, "character_pages"),
                                                     _snap(spark, tables_dir, ts)))


def approx_distinct_members_per_event_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Approximate distinct members per event."""
    return approx_distinct_members_per_event(_events_and_members(spark, tables_dir, ts)[1])


def concurrent_events_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """How many events of one snapshot run at once, over the whole timeline."""
    from arclake.plans.silver import event_entries

    return concurrent_events(event_entries(_load(spark, tables_dir, "event_pages"), _snap(spark, tables_dir, ts)))


def decade_overlap_job(spark, tables_dir: str, ts: int | None = None, out_root: str | None = None) -> DataFrame:
    """Characters that decades have in common.  The decades' summaries are
    stored below ``out_root`` (default: a new folder below the session's
    checkpoint folder) and answer other combinations later."""
    from arclake.plans.silver import bridge_of

    ts, root = _snap(spark, tables_dir, ts), out_root or work_dir(spark, "decades")
    write_snapshot(decade_sketches(span_years(bridge_of(spark, tables_dir, ts))), root, "decade_sketches", ts)
    return decade_overlap(read_snapshot(spark, root, "decade_sketches", ts))
