"""The catalogue source read in one go and as a stream, against a small API."""

import json
import re

import pytest

from arclake.sources.catalogue import Listing, listings_of, records_of
from tests.oracle import as_bag


class SmallApi:
    """Answers with three records a page; page 2 is always missing.  The key
    pair is made up for the test."""

    def get(self, url, timeout):
        import hashlib

        ts, public, digest, offset = re.search(r"ts=(\d+)&apikey=(\w+)&hash=(\w+)&limit=3&offset=(\d+)$", url).groups()
        if digest != hashlib.md5(f"{ts}made-up-private{public}".encode()).hexdigest():
            return 401, "{}"
        page = int(offset) // 3
        if page == 2:
            return 404, None
        named = "title" if "/events" in url else "name"
        return 200, json.dumps({"data": {"results": [{"id": page * 3 + i, named: f"{ts} {i}", "modified": "x"} for i in range(3)]}})


def listing(ts, endpoint, pages):
    return Listing(ts, endpoint, f"https://api.example.com/{endpoint}", "public", "made-up-private", 3, pages)


def expected(listings):
    return as_bag(
        (one.uploaded_at, one.endpoint, page, i, page * 3 + i, f"{one.uploaded_at} {i}", "x")
        for one in listings for page in range(one.pages) if page != 2 for i in range(3)
    )


@pytest.fixture(scope="module", autouse=True)
def tests_on_workers(spark):
    import os

    from arclake.session import ship_package

    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))


def test_answers_without_records():
    good = '{"data": {"results": [{"id": 1, "name": "a"}, 5, {"id": 2.5, "name": 7}]}}'
    assert list(records_of(200, good)) == [(0, 1, "a", None), (1, None, None, None), (2, None, "7", None)]
    for status, body in [(500, good), (None, None), (200, None), (200, good + "]"), (200, good[:-1]), (200, "[]"), (200, "null"),
                         (200, '{"data": 1}'), (200, '{"data": {"results": {}}}'), (200, good.replace("5,", "NaN,"))]:
        assert list(records_of(status, body)) == []


def test_listings_of_several_runs(spark):
    runs = [(1, 7, "characters", "u1", "p", "k", 100, 250, 1), (2, 7, "characters", "u2", "p", "k", 100, 199, 2),
            (3, 7, "events", "u3", "p", "k", 100, None, 3)]
    frame = spark.createDataFrame(runs, "run_id bigint, uploaded_at bigint, endpoint string, base_url string, public_key string, "
                                        "private_key string, page_size int, probe_total bigint, started_at int")
    assert [(one.name, one.base_url, one.pages) for one in listings_of(frame)] == [("7/characters", "u2", 3)]
