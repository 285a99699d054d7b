"""Ids cut out of resource URIs and landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Landed file name of one page of an event's full roster.
ROSTER_FILE_PATTERN = r"^char_events_(\d+)_(\d+)\.json$"


def _digits_to_long(digits: Column) -> Column:
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def id_after(uri: Column | str, marker: str = "characters/") -> Column:
    """The number formed by the digits right after the first ``marker``.

    ``.../characters/123`` gives 123, ``.../characters/123X`` gives 123,
    ``.../characters/`` and a URI without the marker give null.
    """
    col = F.col(uri) if isinstance(uri, str) else uri
    pattern = r"(?s)^.*?" + marker.replace("/", r"\/") + r"(\d*)"
    return _digits_to_long(F.regexp_extract(col, pattern, 1))


def is_clean_id_uri(uri: Column | str, marker: str = "characters/") -> Column:
    """True when the URI ends in ``marker`` followed by digits only."""
    col = F.col(uri) if isinstance(uri, str) else uri
    return F.coalesce(col.rlike(marker.replace("/", r"\/") + r"\d+$"), F.lit(False))


def roster_file_event_id(file_name: Column | str) -> Column:
    """Event id of a roster page file ``char_events_<event_id>_<page>.json``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return _digits_to_long(F.regexp_extract(col, ROSTER_FILE_PATTERN, 1))


def roster_file_page(file_name: Column | str) -> Column:
    """Page number of a roster page file ``char_events_<event_id>_<page>.json``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(col, ROSTER_FILE_PATTERN, 2), F.lit("")).try_cast("int")
