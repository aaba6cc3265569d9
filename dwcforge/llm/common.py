"""Helpers shared by the training-data operators: written tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

from dwcforge.session import checkpoint_root, written

SLICE_BYTES = 1 << 20


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared checkpoint folder, with that folder's own scheme."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Quoted columns of ``df`` other than ``names``, which differ in more than case."""
    gone = {n.lower() for n in names}
    return [quoted(c) for c in df.columns if c.lower() not in gone]


def arrow_schema(fields: str) -> pa.Schema:
    """The Arrow schema of a column list as Spark writes it, for functions that make batches."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(_parse_datatype_string(fields))


def once_per_worker(shared, make: Callable):
    """``make`` applied to a broadcast list's one value, kept for the worker's later tasks.

    A Python worker loads a broadcast once, so what is added to the list stays.
    """
    box = shared.value
    if len(box) == 1:
        box.append(make(box[0]))
    return box[1]


def slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its rows' sizes add up to about SLICE_BYTES; a longer row is alone."""
    ends = np.cumsum(np.asarray(pc.fill_null(sizes, 0)).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame,
    source: Column,
    fields: str,
    prepare: Callable[[], Callable[[list], list[list]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that Python works out from one binary or string column.

    ``prepare`` runs once per task and returns a function from a list of values
    to one list per new column. Existing columns named like a new one are
    replaced; all others, or those named in ``keep``, pass through as they are.
    """
    added: StructType = _parse_datatype_string(fields)
    kept = without(df, added.names) if keep is None else map(quoted, keep)
    work = df.select(*kept, source.alias("source value"))
    schema = StructType(work.schema.fields[:-1] + added.fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        work_out = prepare()
        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            values = batch.column(batch.num_columns - 1)
            for part in slices(batch, pc.binary_length(values)):
                columns = work_out(part.column(part.num_columns - 1).to_pylist())
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + arrays, schema.names)

    return work.mapInArrow(run, schema)
