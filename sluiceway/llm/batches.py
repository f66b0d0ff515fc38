"""Apply vectorized functions to text columns in Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    text_cols: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of roughly ``chunk_bytes`` bytes of text."""
    for batch in batches:
        if batch.num_rows:
            lengths = sum(
                pc.binary_length(batch[name]).to_numpy() for name in text_cols
            )
            chunk_ids = np.cumsum(lengths + _ROW_BYTES, dtype=np.int64) // chunk_bytes
            boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )


def map_texts(
    df: DataFrame,
    text_cols: Sequence[str],
    keep: Sequence[str],
    schema: str,
    batch_fn: Callable[..., Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to the text columns, returning one row per input row.

    The output has the ``keep`` columns followed by those in ``schema``. ``batch_fn`` receives one
    Arrow array of complete, non-null strings per column in ``text_cols`` and returns the values of
    each new column. A new column replaces a ``keep`` column of the same name. Columns not listed
    in ``text_cols`` or ``keep`` are never read.
    """
    added_schema = StructType.fromDDL(schema)
    keep = [
        name for name in keep if name.lower() not in map(str.lower, added_schema.names)
    ]
    passthrough_exprs = {f"_kept{i}": column(name) for i, name in enumerate(keep)}
    text_exprs = {f"_text{i}": sanitize_text(name) for i, name in enumerate(text_cols)}
    projected_df = df.select(
        *(expr.alias(name) for name, expr in (passthrough_exprs | text_exprs).items())
    )
    passthrough_names = list(passthrough_exprs)
    text_names = list(text_exprs)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in added_schema}

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, text_names, chunk_bytes):
            outputs = batch_fn(*(chunk[name] for name in text_names))
            columns = {name: chunk[name] for name in passthrough_names}
            for (name, arrow_type), values in zip(
                arrow_types.items(), outputs, strict=True
            ):
                columns[name] = pa.array(values, arrow_type)
            yield pa.record_batch(columns)

    output_schema = StructType(
        [*projected_df.schema[: len(passthrough_exprs)], *added_schema]
    )
    return projected_df.mapInArrow(process_batches, output_schema).toDF(
        *keep, *added_schema.names
    )
