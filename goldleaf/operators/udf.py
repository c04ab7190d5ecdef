"""Running a user's own per-value Python function over a column.

The function is wrapped in a scalar pandas UDF: Spark ships Arrow batches of
the column to Python workers and the function is mapped over each batch,
so the per-row cost is a Python call but the transfer is columnar. Built-in
expressions (``goldleaf.functions``) stay the fast path; this exists for
logic a user already has in Python.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def vectorize(fn: Callable, return_type: DataType | str = StringType()) -> Callable[[Column], Column]:
    """Wrap a scalar Python function (value -> value, None for NULL) as a
    pandas UDF that maps it over each Arrow batch.

    The function's module is serialised by value with the UDF, so executors
    need only PySpark, not this package or the user's module installed.
    """
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or v is pd.NA else fn(v))

    return apply


def apply_column(df: DataFrame, col: str, fn: Callable, out: str,
                 return_type: DataType | str = StringType()) -> DataFrame:
    """Add ``out`` = ``fn(col)`` computed by a pandas UDF."""
    return df.withColumn(out, vectorize(fn, return_type)(F.col(col)))


_NON_DIGIT = re.compile(r"[^0-9]")


def phone_digits_formatted(value: str) -> str | None:
    """Python phone normaliser: the ASCII digits of ``value`` as
    ``ddd-ddd-dddd`` when there are exactly ten, else None."""
    digits = _NON_DIGIT.sub("", value)
    if len(digits) != 10:
        return None
    return f"{digits[:3]}-{digits[3:6]}-{digits[6:]}"
