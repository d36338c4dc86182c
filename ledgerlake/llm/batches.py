"""Running a Python function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed to a function at once, so that long texts do not pile up in a worker.
ROWS_AT_ONCE = 256


def quoted(name: str):
    """The column of exactly this name, also when it holds dots or back quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(docs: DataFrame, keep: list[str], text: str, returns: str,
              begin: Callable[[], Callable[[list], list]]) -> DataFrame:
    """``keep`` columns of every row beside what a function makes of its text.

    ``begin`` is called once per task and returns the function; that gets a list
    of texts (None where null) and returns one list or Arrow array per column of
    ``returns``.  Other columns of ``docs`` are not read.
    """
    kept = docs.select(*[quoted(c) for c in keep])
    schema = StructType(kept.schema.fields + StructType.fromDDL(returns).fields)
    types = [f.type for f in to_arrow_schema(StructType.fromDDL(returns))]
    names, n_kept = schema.names, len(keep)

    def run(batches):
        work = begin()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = work(part.column(n_kept).to_pylist())
                made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:n_kept], *made], names)

    read = docs.select(*[quoted(c) for c in keep], quoted(text).cast("string"))
    return read.toDF(*map(str, range(n_kept + 1))).mapInArrow(run, schema)  # the text may be kept as well
