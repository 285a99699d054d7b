"""Declared schemas.

Page bodies are parsed with ``from_json`` against these schemas instead of
inferring one: inference costs a full pass over the data, and a snapshot
whose pages hold only empty result lists infers a useless ``array<string>``.
Each record schema declares only the fields the jobs read, so the JSON
parser skips the rest of every record (thumbnails, URLs, item lists of the
other collections) without materialising it.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()


def _collection(*fields: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("available", LONG), *fields])


ITEM = T.StructType([T.StructField("resourceURI", STR), T.StructField("name", STR)])

#: A character record of the characters listing.
CHARACTER_RECORD = T.StructType(
    [
        T.StructField("id", LONG),
        T.StructField("name", STR),
        T.StructField("description", STR),
        T.StructField("comics", _collection()),
        T.StructField("events", _collection()),
        T.StructField("stories", _collection()),
        T.StructField("series", _collection()),
    ]
)

#: An event record of the events listing, with its embedded roster.
EVENT_RECORD = T.StructType(
    [
        T.StructField("id", LONG),
        T.StructField("title", STR),
        T.StructField("description", STR),
        T.StructField("start", STR),
        T.StructField("end", STR),
        T.StructField(
            "characters",
            _collection(
                T.StructField("collectionURI", STR),
                T.StructField("items", T.ArrayType(ITEM)),
            ),
        ),
    ]
)

#: A member record of an event's full roster (a character record; only
#: the id and name are used).
ROSTER_RECORD = T.StructType([T.StructField("id", LONG), T.StructField("name", STR)])

#: Entries of any type as text, used when only their number matters.
ANY_RECORD = STR


def envelope(record: T.DataType) -> T.StructType:
    """The response envelope ``{data: {total, results: [record]}}``."""
    return T.StructType(
        [
            T.StructField(
                "data",
                T.StructType(
                    [
                        T.StructField("total", LONG),
                        T.StructField("results", T.ArrayType(record)),
                    ]
                ),
            )
        ]
    )


MEMBER = T.StructType(
    [T.StructField("character_name", STR), T.StructField("character_id", LONG)]
)
ROSTER = T.ArrayType(MEMBER)

#: Columns of the page tables (one row per fetch attempt of one page).
PAGE_COLUMNS = (
    "fetch_id",
    "uploaded_at",
    "page",
    "request_offset",
    "request_limit",
    "fetched_at",
    "http_status",
    "file_name",
    "body",
)

PAGE_TABLE = T.StructType(
    [
        T.StructField("fetch_id", LONG),
        T.StructField("uploaded_at", LONG),
        T.StructField("page", T.IntegerType()),
        T.StructField("request_offset", LONG),
        T.StructField("request_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("file_name", STR),
        T.StructField("body", STR),
    ]
)
