"""Run a function over the documents of Arrow batches in slices of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch``, each with at most ``limit`` bytes of ``column`` or one row."""
    start = size = 0
    for row, value in enumerate(batch.column(column)):
        length = value.as_buffer().size if value.is_valid else 0
        if row > start and size + length > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, limit: int = 2 << 20
) -> DataFrame:
    """``function`` over all rows of ``docs``, on record batches holding about ``limit`` bytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                yield function(part)

    return docs.mapInArrow(run, schema)
