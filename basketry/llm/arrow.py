"""Columns computed in Python on Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ROWS = 1000


def python_column(source: str, returns: T.DataType, start: Callable[[], Callable[[pa.Array], list | pa.Array]]) -> Column:
    """A column made from ``source``, the only column that leaves the JVM.

    ``start`` runs once for each task and returns the function that turns an array
    into as many values.  It gets at most ``ROWS`` values at a time, so Python holds
    few texts at once.
    """
    kind = to_arrow_type(returns)

    def batches(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        change = start()
        for part in parts:
            made = [pa.array(change(part.slice(i, ROWS)), kind) for i in range(0, max(len(part), 1), ROWS)]
            yield pa.concat_arrays(made)

    return F.arrow_udf(batches, returns).asNondeterministic()(source)
