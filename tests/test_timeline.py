"""Concurrent events against a count day by day, and decades against exact
sets of characters."""

import datetime
import random
from collections import defaultdict
from itertools import combinations, groupby

from pyspark.sql import functions as F

from arclake.operators.concurrency import concurrency
from arclake.plans import activity, gold, silver


def day_by_day(spans):
    """Stretches of days with the same number of spans, from a count per day."""
    count = defaultdict(int)
    for first, last in spans:
        for day in range(first.toordinal(), last.toordinal() + 1):
            count[day] += 1
    rows = []
    for _, group in groupby(enumerate(sorted(count)), key=lambda at: (at[1] - at[0], count[at[1]])):
        days = [day for _, day in group]
        rows.append((datetime.date.fromordinal(days[0]), datetime.date.fromordinal(days[-1]), len(days), count[days[0]]))
    return rows


def test_random_spans(spark):
    rng = random.Random(9)
    day = lambda: datetime.date(1999, 1, 1) + datetime.timedelta(rng.choice([rng.randrange(40), rng.randrange(3000)]))
    spans = [sorted([day(), day()]) for _ in range(60)] + [[day()] * 2 for _ in range(20)]
    spans += [[datetime.date(1, 1, 1), datetime.date(1, 1, 3)], [datetime.date(9999, 12, 30), datetime.date(9999, 12, 30)]]
    # one ends, the next begins: the stretch goes on
    spans += [[datetime.date(2020, 5, 1), datetime.date(2020, 5, 9)], [datetime.date(2020, 5, 10), datetime.date(2020, 5, 20)]]
    odd = [(None, day()), (day(), None), (datetime.date(2001, 1, 2), datetime.date(2001, 1, 1))]
    frame = spark.createDataFrame([(*s, 1) for s in spans + odd], "first date, last date, day int")
    got = sorted(tuple(r) for r in concurrency(frame, "first", "last").collect())
    assert got == day_by_day(spans)
    assert concurrency(frame.limit(0), "first", "last").count() == 0


def test_events_of_a_snapshot(spark, sf001):
    spans = defaultdict(list)
    for r in silver.silver_events_job(spark, sf001).collect():
        if None not in (r.id, r.start_date, r.end_date):
            spans[r.id] += [r.start_date, r.end_date]
    want = day_by_day((min(s), max(s)) for s in spans.values() if max(s).year < 2200)
    got = activity.concurrent_events_job(spark, sf001).orderBy("first_day").collect()
    assert [tuple(r)[:4] for r in got if r.last_day.year < 2200] == want
    assert {r.first_day for r in got if r.peak} == {r.first_day for r in got if r.events == max(r.events for r in got)}


def test_decades(spark, sf001, tmp_path):
    active = defaultdict(set)
    for r in gold.span_years_job(spark, sf001).where("character_id is not null").collect():
        active[r.event_year // 10 * 10].add(r.character_id)
    got = activity.decade_overlap_job(spark, sf001, out_root=str(tmp_path)).collect()
    assert {(r.decade_a, r.decade_b) for r in got} == set(combinations(sorted(active), 2))
    for r in got:
        a, b = active[r.decade_a], active[r.decade_b]
        for estimate, exact in [(r.in_both, a & b), (r.only_a, a - b), (r.only_b, b - a)]:
            assert 0 <= estimate and abs(estimate - len(exact)) <= 0.05 * len(a | b)


def test_large_decades(spark):
    """Sets beyond the size of a summary are estimated."""
    rows = spark.range(300_000).select(F.col("id").alias("character_id"), F.explode(F.array(F.lit(1990), F.lit(2001))).alias("event_year"))
    rows = rows.where("event_year = 1990 or character_id < 100000").unionByName(
        spark.range(300_000, 350_000).select(F.col("id").alias("character_id"), F.lit(2009).alias("event_year")))
    got = activity.decade_overlap(activity.decade_sketches(rows)).first()
    for estimate, exact in [(got.in_both, 100_000), (got.only_a, 200_000), (got.only_b, 50_000)]:
        assert abs(estimate - exact) <= 0.05 * 350_000
