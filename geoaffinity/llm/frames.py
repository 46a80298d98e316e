"""Arrow-batch plumbing shared by the operators: appended columns and their schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .words import bounded_slices


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_columns_by_batch(df: DataFrame, text: str, added: StructType,
                          start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                          max_bytes: int = 4 << 20) -> DataFrame:
    """Append ``added`` columns computed from the ``text`` column of bounded Arrow slices.

    ``start`` runs once per task and returns the function from a text array to
    the new columns.  Input columns that carry a new column's name are replaced.
    """
    kept = [c for c in df.columns if c not in added.names]
    df = df.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text])])
    schema = StructType([df.schema[c] for c in kept] + list(added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = start()
        for part in bounded_slices(batches, text, max_bytes):
            new = columns(part.column(text))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + new, names=kept + added.names)

    return df.mapInArrow(run, schema)
