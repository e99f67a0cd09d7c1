"""Run a function over Arrow batches while carrying the caller's columns along."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A batch from Spark holds up to 10,000 rows; long texts are handed to the
# function in slices of about this many bytes so that its work arrays stay small.
SLICE_BYTES = 1 << 20


def annotate(df: DataFrame, read: str, work: Callable[[pa.Array], pa.StructArray],
             found: StructType, carry: Sequence[str]) -> DataFrame:
    """Return ``row`` (the ``carry`` columns) and ``found`` (what ``work`` makes
    of column ``read``) for every row of ``df``.

    ``work`` gets a slice of the column and returns one struct per value.
    """
    inside = read in carry
    source = df.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                       *([] if inside else [F.col(read).alias("value")]))
    schema = StructType([source.schema["row"], StructField("found", found)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            value = row.field(read) if inside else batch.column("value")
            for lo, hi in slices(value):
                yield pa.RecordBatch.from_arrays(
                    [row.slice(lo, hi - lo), work(value.slice(lo, hi - lo))], ["row", "found"])

    return source.mapInArrow(run, schema)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string column into row ranges of about ``limit`` bytes each."""
    lo, size = 0, 0
    for i, n in enumerate(pc.binary_length(column).to_pylist()):
        if size and size + (n or 0) > limit:
            yield lo, i
            lo, size = i, 0
        size += n or 0
    if lo < len(column):
        yield lo, len(column)


def struct_of(columns: dict[str, object], found: StructType) -> pa.StructArray:
    """Build the result column from one sequence or Arrow array per field."""
    from pyspark.sql.pandas.types import to_arrow_type

    types = {f.name: to_arrow_type(f.dataType) for f in found}
    return pa.StructArray.from_arrays(
        [columns[k] if isinstance(columns[k], pa.Array) else pa.array(columns[k], t)
         for k, t in types.items()], names=list(types))
