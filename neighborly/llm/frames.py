"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from neighborly.session import storage_root


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name when ``df`` already has such a column."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared storage folder and read it back.

    This cuts the lineage: a lost executor re-reads the table instead of
    repeating the work before it.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


SLICE = 500


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def row_mapper(
    make: Callable[[], Callable[..., Iterable[tuple]]], schema: pa.Schema, flush_rows: int = 20_000
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function from a function of one row to its output rows.

    ``make`` runs once in each task and returns the row function, so models
    and caches are set up there.  Output leaves in batches of about
    ``flush_rows`` rows, and only ``SLICE`` input rows at a time become Python
    objects.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_row = make()
        out: list[tuple] = []
        for part in slices(batches):
            for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                out.extend(of_row(*row))
                if len(out) >= flush_rows:
                    yield _batch(out, schema)
                    out = []
        if out:
            yield _batch(out, schema)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
