"""Run a function over the texts of a documents table, in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_OF = Callable[..., Iterable[tuple]]

# Rows handed on at once; a batch of long results stays small.
OUTPUT_ROWS = 2000


def return_memory() -> None:
    """Give memory that is free back to the system.

    Python processes go on to other jobs' tasks. Arrow and the C library both keep what was
    freed, such as a tokenizer's, and each process of an executor would hold its own share.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_rows(df: DataFrame, make: Callable[[], ROWS_OF], schema: str, last: tuple | None = None) -> DataFrame:
    """Replace each row of ``df`` by the rows that a function yields for it.

    ``make`` runs once in each task and returns the function, so that tokenizers and
    compressors are built where they are used. The function takes the row's columns in
    order and yields tuples in the order of ``schema``. With ``last``, it is called once
    more with these values after a task's rows.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, out)], schema=out
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of, rows = make(), []
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                for row in zip(*(column.to_pylist() for column in part.columns)):
                    rows.extend(rows_of(*row))
                    if len(rows) >= OUTPUT_ROWS:
                        yield to_batch(rows)
                        rows = []
        if last is not None:
            rows.extend(rows_of(*last))
        if rows:
            yield to_batch(rows)
        del rows_of, rows
        return_memory()

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, keys: list[str], rows_of: ROWS_OF, schema: str) -> DataFrame:
    """Replace each group of rows with equal ``keys`` by the rows that a function yields.

    The function takes the group's rows as a list of tuples. Many small groups share a
    task without a call between Spark and Python for each; one group is held at a time.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys)
    places = [df.columns.index(key) for key in keys]
    ended = "no more rows"

    def make() -> Callable[..., Iterable[tuple]]:
        held: list[tuple] = []

        def rows(*row: object) -> Iterable[tuple]:
            done = held and (row == (ended,) or any(row[k] != held[0][k] for k in places))
            if done:
                yield from rows_of(held)
                held.clear()
            if row != (ended,):
                held.append(row)

        return rows

    return map_rows(grouped, make, schema, last=(ended,))
