"""Grouped summaries and the analyses built on them.

``SUM`` and ``AVG`` skip NULLs (an all-NULL group gives NULL) and
``COUNT(*)`` counts every row. Every aggregate runs as a partial aggregate on
the map side before the shuffle, so a hot group is reduced early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.ordered import previous_value, rank_desc_within
from goldleaf.sources.storage import checkpointed


def summarize(df: DataFrame, keys: Sequence[str], **measures: Column) -> DataFrame:
    """``GROUP BY keys`` with named measures; no keys gives one row.
    NULL keys form one group."""
    aggs = [m.alias(n) for n, m in measures.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def above_average(df: DataFrame, key: str, value: str,
                  total: str = "total", mean: str = "mean_total") -> DataFrame:
    """Groups whose total of ``value`` exceeds the mean of the non-NULL group
    totals, with both figures. The mean is a single aggregate value, fetched
    once and applied as a literal. The totals are saved, so both uses see the
    same sums."""
    totals = checkpointed(df.groupBy(key).agg(F.sum(value).alias(total)))
    avg = totals.agg(F.avg(total)).first()[0]
    mean_col = F.lit(avg).cast("double")
    return totals.filter(F.col(total) > mean_col).select(key, total, mean_col.alias(mean))


def margin(totals: DataFrame, costs: DataFrame, key: str, total: str, cost: str,
           out: str = "margin_percent") -> DataFrame:
    """Markup of each group's total over its cost, in percent:
    ``(total - cost) / cost * 100``. Exact-key inner join, so groups without a
    cost drop out; a zero cost gives NULL."""
    joined = totals.join(costs, key, "inner")
    ratio = F.try_divide(F.col(total) - F.col(cost).cast("double"), F.col(cost).cast("double"))
    return joined.withColumn(out, (ratio * F.lit(100.0)).cast("double"))


def rank_groups(totals: DataFrame, value: str, out: str) -> DataFrame:
    """``RANK()`` of groups by ``value`` descending; NULL values rank after all
    others, at 1 + the number of non-NULL values. The values are saved first: a
    floating-point sum computed twice can differ in its last bit."""
    totals = checkpointed(totals)
    ranked = rank_desc_within(totals.withColumn("_all", F.lit(0)), value, out, ["_all"]).drop("_all")
    non_null = totals.agg(F.count(value)).first()[0]
    return ranked.withColumn(out, F.coalesce(F.col(out), F.lit(non_null + 1).cast("int")))


def rising_periods(df: DataFrame, key: str, period: str, value: str,
                   total: str = "total", prev: str = "prev_total") -> DataFrame:
    """(key, period) groups whose total beats the same key's previous period
    that has rows, whatever the gap. NULL on either side gives no row. The totals
    are saved first, so that equal ones stay equal to the last bit."""
    totals = checkpointed(df.groupBy(key, period).agg(F.sum(value).alias(total)))
    with_prev = previous_value(totals, [period], total, prev, partition=[key])
    return with_prev.filter(F.col(total) > F.col(prev)).select(key, period, total, prev)
