"""Name keys for finding namesakes across spelling variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _key(name: str | None) -> str | None:
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name)
    return " ".join(text.split()).casefold()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(_key, na_action="ignore")


def name_key(name: Column | str) -> Column:
    """NFKC form, trimmed, inner white space runs made one space, case-folded.

    Spark SQL has no Unicode normalisation, so this one expression runs as
    an Arrow-batched pandas UDF.
    """
    return _name_key(F.col(name) if isinstance(name, str) else name)
