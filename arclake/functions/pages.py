"""Reading page bodies: parsing, validity and fetch outcomes."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arclake.schemas import ANY_RECORD, envelope

#: JSON as its standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: Name of the field put after a body; random, so that no stored body holds it.
_END = f"end_{uuid.uuid4().hex}"


def one_document(body: Column | str, schema: T.DataType) -> Column:
    """The body parsed as ``schema``; null unless it is one JSON document.

    Spark's parser stops after the first value and would overlook what
    follows.  So the body is read as the first of two elements of an array,
    of which the second is known only here: text or documents after the
    first one break the array or put something else in second place.
    """
    col = F.col(body) if isinstance(body, str) else body
    records = isinstance(schema, T.StructType)
    element = T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())]) if records else schema
    pair = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"{_END}":true}}]')), T.ArrayType(element), STRICT_JSON)

    def first(pair: Column) -> Column:
        end = pair[1].getField(_END) if records else F.contains(pair[1], F.lit(_END))
        return F.when((F.size(pair) == 2) & end, pair[0])

    # inside a lambda, so that the body is parsed once for all three uses
    return F.transform(F.array(pair), first)[0]


def results_of(body: Column | str, record: T.DataType = ANY_RECORD) -> Column:
    """``data.results`` of a response body parsed with a declared record schema.

    Null unless the body is one JSON document with an array at
    ``data.results``: error bodies, HTML, bodies cut short and null bodies all
    give null, so they explode to no rows.
    """
    return one_document(body, envelope(record)).getField("data").getField("results")


def is_good_page(http_status: Column | str, results: Column) -> Column:
    """A usable landed response: status 200 and a results array."""
    status = F.col(http_status) if isinstance(http_status, str) else http_status
    return F.coalesce((status == 200) & results.isNotNull(), F.lit(False))


#: Fetch outcomes, in the order they are checked.
OUTCOMES = ("timeout", "http_error", "not_json", "no_results", "ok")


def outcome(http_status: Column | str, body: Column | str, results: Column) -> Column:
    """Classify one fetch attempt; the first that applies wins.

    ``timeout`` (no status or no body), ``http_error`` (status not 200),
    ``not_json`` (the body is not one JSON document), ``no_results`` (JSON
    without an array at ``data.results``), else ``ok``.  The strict JSON
    check only runs for bodies that failed the typed parse.
    """
    status = F.col(http_status) if isinstance(http_status, str) else http_status
    text = F.col(body) if isinstance(body, str) else body
    return (
        F.when(status.isNull() | text.isNull(), F.lit("timeout"))
        .when(status != 200, F.lit("http_error"))
        .when(results.isNotNull(), F.lit("ok"))
        .when(one_document(text, T.StringType()).isNull() & (F.trim(text) != "null"), F.lit("not_json"))
        .otherwise(F.lit("no_results"))
    )


_ID_SPAN = Decimal(10**20)  # above the range of a shifted 64-bit id
_ID_SHIFT = Decimal(2**63)  # makes every 64-bit id non-negative


def attempt_order_key(fetched_at: Column | str, fetch_id: Column | str) -> Column:
    """One number ordering attempts by (fetched_at, fetch_id).

    ``micros * 10^20 + (fetch_id + 2^63)`` as DECIMAL(38, 0): its maximum
    is the latest attempt, and a max over a fixed-width decimal runs as a
    hash aggregate (a max over a struct would need a sort-based one).
    """
    ts = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    fid = F.col(fetch_id) if isinstance(fetch_id, str) else fetch_id
    dec = "decimal(38,0)"
    return (F.unix_micros(ts).cast(dec) * F.lit(_ID_SPAN).cast(dec)
            + (fid.cast(dec) + F.lit(_ID_SHIFT).cast(dec))).cast(dec)


def fetch_id_of(key: Column) -> Column:
    """The fetch id inside an :func:`attempt_order_key`."""
    return (F.pmod(key, F.lit(_ID_SPAN).cast("decimal(38,0)")) - F.lit(_ID_SHIFT).cast("decimal(38,0)")).cast("bigint")
