"""Arrow-batched Python over text columns, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from arclake.session import ship_package

#: Rows handed to a batch function at a time, so that texts exist as Python
#: strings only a few at once.
SLICE_ROWS = 256

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.large_string(),
    "boolean": pa.bool_(), "binary": pa.large_binary(), "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.large_string()),
    "array<struct<kind:string,start:int,end:int>>": pa.list_(
        pa.struct([("kind", pa.large_string()), ("start", pa.int32()), ("end", pa.int32())])
    ),
}


def map_columns(df: DataFrame, columns: list[str], schema: dict[str, str],
                start: Callable[[], Callable[..., tuple]], rows: int = SLICE_ROWS) -> DataFrame:
    """Turn some columns of ``df`` into the columns of ``schema``.

    ``start()`` runs once per task and returns the batch function, which
    takes one list per column and returns one list per output column (of any
    common length).  Only the named columns reach Python.
    """
    ship_package(df.sparkSession)
    types = [ARROW_TYPES[t] for t in schema.values()]
    names = list(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                out = convert(*(part.column(i).to_pylist() for i in range(part.num_columns)))
                arrays = [pa.array(values, type=t) for values, t in zip(out, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.select(*columns).mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in schema.items()))


def keep_rows(df: DataFrame, column: str, start: Callable[[], Callable[[list], list[bool]]],
              rows: int = SLICE_ROWS) -> DataFrame:
    """The rows of ``df``, whole, whose ``column`` the batch function keeps."""
    ship_package(df.sparkSession)
    index = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield part.filter(pa.array(keep(part.column(index).to_pylist()), type=pa.bool_()))

    return df.mapInArrow(run, df.schema)


def replace_column(df: DataFrame, column: str, start: Callable[[], Callable[[list], list]],
                   rows: int = SLICE_ROWS) -> DataFrame:
    """``df`` with the strings of ``column`` replaced by the batch function's."""
    ship_package(df.sparkSession)
    index = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                new = pa.array(convert(part.column(index).to_pylist()), type=part.column(index).type)
                yield part.set_column(index, part.schema.field(index), new)

    return df.mapInArrow(run, df.schema)


def keep_and_fill(df: DataFrame, source: str, column: str, start: Callable[[], Callable[[list], list]],
                  rows: int = SLICE_ROWS) -> DataFrame:
    """The rows of ``df`` for whose ``source`` the batch function has a value;
    ``column`` takes it where it is null."""
    ship_package(df.sparkSession)
    read, write = df.columns.index(source), df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                found = pa.array(find(part.column(read).to_pylist()), type=part.column(write).type)
                filled = part.set_column(write, part.schema.field(write), pc.coalesce(part.column(write), found))
                yield filled.filter(found.is_valid())

    return df.mapInArrow(run, df.schema)
