"""User functions on columns: the slow path, for user code only.

Built-in expressions stay inside generated code; a Python function needs rows
shipped to a Python worker. The vectorized form moves Arrow batches and calls
the function once per batch of pandas Series, which is far cheaper than a
call per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_udf(df: DataFrame, fn: Callable, cols: list[str], out: str,
              return_type: str = "string", vectorized: bool = True) -> DataFrame:
    """Add column ``out`` = ``fn`` of ``cols``.

    ``vectorized``: ``fn`` takes and returns pandas Series (a pandas UDF).
    Otherwise ``fn`` takes and returns scalars and runs as an Arrow-batched
    Python UDF."""
    if vectorized:
        udf = F.pandas_udf(fn, return_type)
    else:
        udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))
