"""Scalar column expressions.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation; only :func:`names.name_key` needs Python
(Unicode NFKC has no Spark SQL counterpart) and runs as an Arrow-batched
pandas UDF.
"""

from arclake.functions.dates import days_between, parse_event_date, years_touched
from arclake.functions.ids import id_after, roster_file_event_id, roster_file_page
from arclake.functions.pages import is_good_page, outcome, results_of

__all__ = [
    "days_between",
    "parse_event_date",
    "years_touched",
    "id_after",
    "roster_file_event_id",
    "roster_file_page",
    "is_good_page",
    "outcome",
    "results_of",
]
