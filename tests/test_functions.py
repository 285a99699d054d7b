"""Scalar functions against plain-Python statements of the same rules, on
generated and hand-picked odd inputs."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arclake.functions.dates import epoch_day, parse_event_date, years_touched
from arclake.functions.ids import id_after, is_clean_id_uri, roster_file_event_id, roster_file_page
from arclake.functions.pages import attempt_order_key, fetch_id_of, outcome, results_of


def py_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
        return None
    try:
        if len(text) > 10:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10])) if text[:4] != "0000" else None
    except ValueError:
        return None


def py_id(uri):
    if uri is None or "characters/" not in uri:
        return None
    digits = re.match(r"[0-9]*", uri.split("characters/", 1)[1]).group(0)
    return int(digits) if digits and int(digits) < 2**63 else None


date_texts = st.one_of(
    st.none(),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", fullmatch=True),
    st.from_regex(r"\d{4}-\d{2}-\d{2}", fullmatch=True),  # may draw non-ASCII digits: not a date
    st.sampled_from(["", "TBD", "0000-00-00 00:00:00", "2020-13-01", "2020-02-30", "2021-02-28 24:00:00",
                     "2021-02-28T10:00:00", " 2021-02-28", "2021-2-8"]),
    st.text(alphabet="0123456789-: T", max_size=20),
)

uris = st.one_of(
    st.none(),
    st.builds(lambda head, tail: head + tail,
              st.sampled_from(["https://api.x/v1/public/characters/", "characters/", "x/characters/y/characters/", "",
                               "https://api.x/v1/public/events/"]),
              st.text(alphabet="0123456789X/ab", max_size=25)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts, min_size=50, max_size=200))
def test_parse_event_date(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_date("t")).collect()]
    assert got == [py_date(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(uris, min_size=50, max_size=200))
def test_id_after(spark, values):
    df = spark.createDataFrame([(u,) for u in values], "u string")
    rows = df.select(id_after("u"), is_clean_id_uri("u")).collect()
    assert [r[0] for r in rows] == [py_id(u) for u in values]
    assert [r[1] for r in rows] == [u is not None and re.search(r"characters/[0-9]+$", u) is not None for u in values]


def test_file_names(spark):
    names = ["char_events_151_0.json", "char_events_7_12.json", "characters_3.json", "char_events__1.json", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(
        roster_file_event_id("n"), roster_file_page("n")).collect()
    assert [tuple(r) for r in rows] == [(151, 0), (7, 12), (None, None), (None, None), (None, None)]


def test_spans_and_epoch_day(spark):
    rows = spark.createDataFrame(
        [(dt.date(2000, 12, 30), dt.date(2002, 1, 2)), (dt.date(2004, 1, 10), dt.date(2003, 12, 31)), (None, None)],
        "s date, e date").select(years_touched("s", "e")).collect()
    assert [r[0] for r in rows] == [[2000, 2001, 2002], [2004, 2003], None]
    day = spark.range(1).select(epoch_day(F.lit(1793739600)), epoch_day(F.lit(86399)), epoch_day(F.lit(-1))).first()
    assert tuple(day) == (dt.date(2026, 11, 3), dt.date(1970, 1, 1), dt.date(1969, 12, 31))


def test_outcomes(spark):
    bodies = [  # made-up responses, including deliberately broken ones
        (200, '{"data":{"results":[{"id":1}]}}', "ok"),
        (200, '{"data":{"results":[{"id":1}', "not_json"),
        (200, '{"code":"RequestThrottled","message":"slow down"}', "no_results"),
        (200, '{"data":{"results":null}}', "no_results"),
        (429, '{"code":"RequestThrottled"}', "http_error"),
        (500, "<html>oops</html>", "http_error"),
        (None, None, "timeout"),
        (200, None, "timeout"),
    ]
    df = spark.createDataFrame([(s, b) for s, b, _ in bodies], "s int, b string")
    got = [r[0] for r in df.select(outcome("s", "b", results_of("b"))).collect()]
    assert got == [o for _, _, o in bodies]


def test_attempt_order_key_orders_like_the_pair(spark):
    rows = [(dt.datetime(2026, 11, 3, 21, 0, 0, 5), 7), (dt.datetime(2026, 11, 3, 21, 0, 0, 5), -3),
            (dt.datetime(2026, 11, 3, 21, 0, 0, 4), 2**62), (dt.datetime(1969, 12, 31, 23, 59), 9),
            (dt.datetime(2026, 11, 3, 21, 0, 0, 5), 2**63 - 1)]
    df = spark.createDataFrame(rows, "t timestamp, f bigint").withColumn("k", attempt_order_key("t", "f"))
    ordered = [(r.t, r.f) for r in df.orderBy("k").collect()]
    assert ordered == sorted(rows)
    assert [r[0] for r in df.select(fetch_id_of(F.col("k"))).collect()] == [f for _, f in rows]


def test_a_body_is_one_strict_json_document(spark):
    from pyspark.sql import functions as F

    from arclake.functions.pages import outcome, results_of

    good = '{"data": {"total": 1, "results": [{"id": 1}]}}'
    bodies = {
        good: "ok", f" {good}\n": "ok", '{"data": {"results": [1, 2]}}': "ok", '{"data": {"results": {}}}': "no_results",
        "null": "no_results", "[]": "no_results", f"{good} more": "not_json", good + good: "not_json", good + "]": "not_json",
        good + ",{}] more": "not_json", good + ",{}": "not_json",
        good.replace('"', "'"): "not_json", good.replace("1,", "NaN,"): "not_json", good[:-1]: "not_json", "": "not_json",
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select("body", outcome(F.lit(200), "body", results_of("body")).alias("outcome"))
    assert {r.body: r.outcome for r in got.collect()} == bodies
