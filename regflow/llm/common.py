"""What several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a worker turns into Python objects at a time.
ROWS = 512


def batches(stream: Iterable, rows: int = ROWS) -> Iterator:
    """Arrow batches in slices of at most ``rows`` rows, so that few long texts are held at once."""
    for batch in stream:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(text: str = "text") -> Column:
    """A text as UTF-8 bytes for a worker; NULL is the empty text."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def row_key(id_col: str = "doc_id", text: str = "text") -> Column:
    """A number that stands for a document's id and text together.

    Rows that repeat both are one document to the operators that use it.
    """
    return F.xxhash64(F.col(id_col), F.col(text))


def map_arrow(df: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work(batch)`` of every slice of ``df``'s rows; it returns a list of columns."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    shape = to_arrow_schema(StructType.fromDDL(schema))

    def run(stream):
        for batch in batches(stream):
            columns = work(batch)
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                 for c, f in zip(columns, shape)], schema=shape)

    return df.mapInArrow(run, schema)
