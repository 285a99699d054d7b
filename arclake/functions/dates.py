"""Event dates: parsing the API's date texts and spans in days and years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted date texts: ``yyyy-MM-dd``, optionally followed by a space and a
#: ``HH:mm:ss`` time, as the events listing writes them.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_date(text: Column | str) -> Column:
    """The calendar date of a start or end text, null unless it is valid.

    Junk such as ``TBD``, ``''``, ``0000-00-00 00:00:00``, year 0 or month
    13 gives null; so does a valid date with an impossible time of day.
    """
    t = _col(text)
    date = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    time_ok = F.when(F.length(t) == 10, F.lit(True)).otherwise(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    )
    year_ok = F.substring(t, 1, 4) != F.lit("0000")  # the calendar has no year 0
    return F.when(t.rlike(DATE_TEXT) & year_ok & time_ok, date)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end; 0 on the same day, negative if reversed."""
    return F.datediff(_col(end), _col(start))


def years_touched(start: Column | str, end: Column | str) -> Column:
    """Every calendar year from year(start) to year(end), both included.

    A reversed span still covers the years between; a null end gives null,
    which ``explode`` turns into no rows.
    """
    return F.sequence(F.year(_col(start)), F.year(_col(end)))


def epoch_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an instant given in epoch seconds.

    Computed from whole days since 1970-01-01, so the session time zone
    plays no part.
    """
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(epoch_seconds) / 86400).cast("int"))
