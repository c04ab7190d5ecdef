"""Order-dependent window results computed without a single-partition window.

A window with no ``PARTITION BY`` (a running total over the whole table, a
global dense rank, the previous row's value) makes Spark move every row into
one task. A window partitioned by a low-cardinality column (five regions, one
of them holding 40% of the rows) is barely better. The functions here keep
the same results but spread the work:

1. ``range_buckets`` cuts the leading sort column into contiguous ranges at
   approximate percentiles. Equal keys always land in the same range, so ties
   stay together.
2. The window runs inside each range (partitioned by the range id and any
   grouping columns), in parallel over all ranges.
3. A per-range summary (one row per range and group, so its size is bounded by
   the number of ranges plus groups) supplies what earlier ranges contribute:
   their sum, or their last value.

Hot keys never concentrate in one task here: callers first collapse rows with
equal sort keys into one row with a count, run the ordered step over distinct
keys, and then either join back or re-expand the counts with
``expand_counts``, which deals the copies out over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampNTZType, TimestampType

BUCKET = "_range_bucket"
# Target rows per range; the number of ranges grows with the table.
ROWS_PER_RANGE = 5_000_000
# Rows per range that the choice of split points looks at.
SAMPLE_PER_RANGE = 256
# Copies of one row that a single task makes (see ``expand_counts``).
EXPAND_CHUNK = 250_000


def default_buckets(df: DataFrame) -> int:
    """At least one range per shuffle partition of the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_position(key: str, dtype: DataType) -> Column:
    """Column ``key`` as a double that never falls where the key rises. Keys too
    close for a double share a position. NULL comes first and NaN last, as in
    Spark's ascending order."""
    if isinstance(dtype, (DateType, TimestampNTZType)):
        # Wall-clock seconds: a time zone's clock changes would break the order.
        seconds = F.unix_date(F.col(key).cast("date")).cast("double") * 86_400
        if isinstance(dtype, TimestampNTZType):
            seconds = seconds + F.hour(key) * 3_600 + F.minute(key) * 60 + F.second(key)
        position = seconds
    elif isinstance(dtype, (NumericType, TimestampType)):
        # Adding zero turns -0.0 into 0.0, which Spark holds equal.
        position = F.col(key).cast("double") + F.lit(0.0)
    else:
        raise TypeError(f"ranges need a number, date or time as leading sort key, not {dtype.simpleString()}")
    return F.when(F.isnan(position), F.lit(float("inf"))).otherwise(F.coalesce(position, F.lit(float("-inf"))))


def split_points(df: DataFrame, key: str, n: int | None = None) -> list[float]:
    """Ascending positions that cut the rows of ``df`` into ranges of about equal
    row counts: ``n``, or one per ``ROWS_PER_RANGE`` rows and at least one per
    shuffle partition.

    The percentiles come from a share of the rows that holds about
    ``SAMPLE_PER_RANGE`` per range, so what the last task merges depends on the
    number of ranges and not on the number of input files. The points only
    decide how even the ranges are, never the result.
    """
    positions = df.select(sort_position(key, df.schema[key].dataType).alias("_position"))
    total = positions.count()
    ranges = n or max(default_buckets(df), -(-total // ROWS_PER_RANGE))
    if total == 0 or ranges < 2:
        return []
    share = min(1.0, ranges * SAMPLE_PER_RANGE / total)
    inner = [i / ranges for i in range(1, ranges)]
    found = positions.sample(share, seed=17).agg(
        F.percentile_approx("_position", inner, max(10_000, 10 * ranges))).first()[0]
    return sorted({p for p in found or [] if abs(p) != float("inf")})


def range_buckets(df: DataFrame, key: str, n: int | None = None,
                  split_source: DataFrame | None = None) -> DataFrame:
    """Add ``_range_bucket``: the index of the ``key`` range holding each row,
    found by binary search.

    Rows with equal ``key`` share a bucket, every key of bucket ``i`` sorts
    before every key of bucket ``i + 1``, and NULL keys go to bucket 0 (so
    the order is ascending with NULLs first). Any split points give correct
    results; they only decide the balance. ``split_source`` (a frame with the
    same ``key`` column, e.g. the raw rows an aggregate came from) lets the
    split-point pass scan one column instead of recomputing ``df``.
    """
    points = split_points(split_source if split_source is not None else df, key, n)
    if not points:
        return df.withColumn(BUCKET, F.lit(0))
    search = Bucketizer(splits=[float("-inf"), *points, float("inf")], inputCol="_position", outputCol=BUCKET)
    placed = search.transform(df.withColumn("_position", sort_position(key, df.schema[key].dataType)))
    return placed.withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_position")


def prefix_sum(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    partition: Sequence[str] = (),
    n: int | None = None,
    split_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``partition`` whose
    ``order`` key is less than or equal to this row's (ties included, like a
    ``RANGE UNBOUNDED PRECEDING`` frame). Partition values match NULL-safely.
    Meant for one row per distinct key; see the module notes."""
    part = list(partition)
    b = range_buckets(df, order[0], n, split_source)
    local = Window.partitionBy(BUCKET, *part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    b = b.withColumn("_local", F.sum(value).over(local))
    totals = b.groupBy(BUCKET, *part).agg(F.sum(value).alias("_bucket_sum"))
    earlier = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.sum("_bucket_sum").over(earlier)).drop("_bucket_sum")
    joined = join_back(b, offsets, [BUCKET, *part])
    # Like SQL SUM: NULL only while every value so far is NULL.
    local, offset = F.col("_local"), F.col("_offset")
    total = F.when(local.isNull() & offset.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0)))
    return joined.withColumn(out, total).drop("_local", "_offset", BUCKET)


def previous_value(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    partition: Sequence[str] = (),
    n: int | None = None,
    split_source: DataFrame | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out`` = ``value`` of the row just before in ``order`` within the
    same ``partition`` (NULL on the first row), or with ``reverse`` of the row
    just after. Expects distinct keys: rows with equal ``partition + order``
    have no defined order among themselves."""
    part = list(partition)
    b = range_buckets(df, order[0], n, split_source)
    ordering = [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]
    local = Window.partitionBy(BUCKET, *part).orderBy(*ordering)
    b = (b.withColumn(out, F.lag(value, 1).over(local))
          .withColumn("_pos", F.row_number().over(local)))
    sort_key = F.struct(*[F.col(c) for c in order])
    nearest = F.min_by if reverse else F.max_by
    lasts = b.groupBy(BUCKET, *part).agg(nearest(F.col(value), sort_key).alias("_last"))
    prev_bucket = Window.partitionBy(*part).orderBy(F.desc(BUCKET) if reverse else F.asc(BUCKET))
    carry = lasts.withColumn("_carry", F.lag("_last", 1).over(prev_bucket)).drop("_last")
    joined = join_back(b, carry, [BUCKET, *part])
    return (joined.withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col(out)))
                  .drop("_pos", "_carry", BUCKET))


def expand_counts(df: DataFrame, count: str, index: str = "_copy", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row with ``count = c`` into ``c`` rows numbered 1..c in
    ``index``; rows with a count below 1 disappear.

    Every row is first cut into chunks of at most ``chunk`` copies, which are
    dealt evenly over the cluster and only then expanded, so no task makes all
    copies of a hot key and no array holds more than ``chunk`` elements.
    """
    copies = F.col(count).cast("long")
    starts = F.sequence(F.lit(1).cast("long"), copies, F.lit(chunk).cast("long"))
    chunks = df.filter(copies >= 1).withColumn("_first", F.explode(starts)).repartition(default_buckets(df))
    last = F.least(F.col("_first") + (chunk - 1), copies)
    return chunks.withColumn(index, F.explode(F.sequence("_first", last))).drop("_first")


def dense_rank_desc(df: DataFrame, value: str, out: str, n: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of distinct non-NULL ``value``s strictly larger
    than this row's (a gapless rank, highest first), without a global window."""
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    distinct = distinct.withColumn("_neg", -F.col(value)).withColumn("_one", F.lit(1))
    source = df.select((-F.col(value)).alias("_neg"))
    ranked = prefix_sum(distinct, ["_neg"], "_one", out, n=n, split_source=source)
    ranked = ranked.select(value, F.col(out).cast("int").alias(out))
    return df.join(ranked, value, "left")


def rank_desc_within(df: DataFrame, value: str, out: str, partition: Sequence[str],
                     n: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same ``partition`` with a strictly
    larger ``value`` (``RANK()`` ordered by ``value DESC``), computed from
    per-value counts so a large partition is not one task."""
    part = list(partition)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*part, value).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_neg", -F.col(value)))
    source = df.select((-F.col(value)).alias("_neg"))
    upto = prefix_sum(counts, ["_neg"], "_n", "_upto", partition=part, n=n, split_source=source)
    ranks = upto.select(*part, value, (F.col("_upto") - F.col("_n") + 1).cast("int").alias(out))
    return join_back(df, ranks, [*part, value])


def group_average(df: DataFrame, value: str, out: str, partition: Sequence[str]) -> DataFrame:
    """Add ``out`` = mean of ``value`` over rows sharing ``partition`` (NULL-safe),
    as an aggregate joined back rather than a window over few huge groups."""
    part = list(partition)
    means = df.groupBy(*part).agg(F.avg(value).alias(out))
    return join_back(df, means, part)


def join_back(df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Attach the non-key columns of ``summary`` to ``df`` on ``keys``, NULL
    matching NULL. ``summary`` holds one row per key, so rows of ``df`` are
    neither lost nor repeated; a hot key on the ``df`` side is split by AQE's
    skew-join handling, and a small summary is broadcast by AQE at run time."""
    renamed = summary.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        *[c for c in summary.columns if c not in keys],
    )
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_key_{i}"))
    return df.join(renamed, cond, how).drop(*[f"_key_{i}" for i in range(len(keys))])
