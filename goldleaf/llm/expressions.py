"""Helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used. Inside
    the functions of arrays, Spark would compute it again for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
