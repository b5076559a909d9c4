"""Python functions over whole texts as Spark columns, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_column(
    text: str, kind: str, start: Callable[[], Callable[..., Any]], arrow: pa.DataType, *more: str, in_batches: bool = False
) -> Column:
    """A column computed from the UTF-8 bytes of ``text`` (null: empty).

    ``start`` runs once per task and returns the function to apply to each text,
    and to the values of the columns ``more``.  With ``in_batches`` it is applied
    to lists of them instead and returns a list.  The column counts as
    non-deterministic, so that the optimizer never computes it twice.
    """

    def each(batches: Iterator[Any]) -> Iterator[pa.Array]:
        apply = start()
        for batch in batches:
            columns = [column.to_pylist() for column in (batch if isinstance(batch, tuple) else (batch,))]
            columns[0] = [content or b"" for content in columns[0]]
            yield pa.array(apply(*columns) if in_batches else list(map(apply, *columns)), arrow)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each(batches)

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return each(batches)

    udf = F.arrow_udf(several if more else one, kind).asNondeterministic()
    return udf(F.col(text).cast("binary"), *[F.col(name) for name in more])
