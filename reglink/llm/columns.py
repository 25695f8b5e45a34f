"""Batch helpers shared by the corpus operators.

A text operator is a plain function from a list of values to Arrow arrays. ``with_columns``
runs it on the executors, one Arrow batch at a time, beside the columns a table already has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reglink.sources.workdir import work_dir

Compute = Callable[[list], Sequence[pa.Array]]


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the named columns, whatever their letter case."""
    gone = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in gone])


def with_columns(
    df: DataFrame, source: str, added: str, make: Callable[[], Compute], max_bytes: int = 8 << 20
) -> DataFrame:
    """Append the columns of the DDL string ``added``, computed from the column ``source``.

    ``make`` is called once per task and returns the function to run, so models and tables
    are set up once. The function gets slices of at most ``max_bytes`` characters or one
    value, whichever is more, which bounds a task's memory. Columns of ``df`` whose names
    clash with the new ones are replaced.
    """
    new = StructType.fromDDL(added)
    kept = without(df, [n for n in new.names if n.lower() != source.lower()])
    schema = StructType([*kept.schema.fields, *new.fields])
    at = kept.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            values = batch.column(at).to_pylist()
            for start, stop in slices(values, max_bytes):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *compute(values[start:stop])], names=schema.names
                )

    return kept.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written compressed to the session's shared folder and read back.

    It cuts the lineage as a checkpoint does, at a fraction of the space.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(values: Sequence, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``values`` whose lengths add up to at most ``max_bytes``, or single values."""
    start, size = 0, 0
    for i, value in enumerate(values):
        n = len(value) if value is not None else 0
        if i > start and size + n > max_bytes:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(values):
        yield start, len(values)
