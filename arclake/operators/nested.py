"""Nesting and unnesting child lists, and choosing between two lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(df: DataFrame, key: str, fields: Sequence[str], name: str) -> DataFrame:
    """One row per ``key`` with its rows' ``fields`` collected into a sorted
    array of structs named ``name`` (repeats kept, nulls first per field).

    The array is built with map-side partial aggregation; a key's array
    still ends in one row, so nest only where the output needs the array.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def unnest(df: DataFrame, array_col: str | Column, keep: Sequence[str], position: str | None = None,
           alias: str = "item") -> DataFrame:
    """One row per element of an array column; null or empty arrays give none."""
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    if position is None:
        return df.select(*keep, F.explode(col).alias(alias))
    return df.select(*keep, F.posexplode(col).alias(position, alias))


def prefer_override(base: DataFrame, override: DataFrame, key, hot: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Row-level override of child rows by key.

    Returns ``(kept_base, kept_override)``: override rows of keys that also
    have base rows, and base rows of keys without such override rows.  Their
    union replaces each key's base rows by its override rows, with no merge.
    Both steps are semi/anti joins against one-row-per-key tables; override
    keys with very many rows (``hot``, or found here) are joined by
    broadcast, so a hot key is never gathered into a single task.
    """
    from arclake.operators.skew import split_hot_join

    keys = [key] if isinstance(key, str) else list(key)
    base_keys = base.select(*keys).distinct()
    kept_override = split_hot_join(override, base_keys, keys, "left_semi", hot=hot)
    override_keys = kept_override.select(*keys).distinct()
    kept_base = base.join(override_keys, keys, "left_anti")
    return kept_base, kept_override


def attach(parent: DataFrame, child: DataFrame, on, how: str = "left") -> DataFrame:
    """Left-join child columns to their parent; unmatched parents stay."""
    return parent.join(child, on, how)
