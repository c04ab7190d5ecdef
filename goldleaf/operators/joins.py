"""Joins: lookups, orphan flags, coalesced full joins, co-partitioned and
skew-resistant joins.

Join strategy is left to the optimizer and AQE: a dimension that turns out
small at run time is broadcast by AQE from its measured size, and a skewed
shuffle partition is split by AQE's skew-join handling. ``skew_join`` adds
explicit salting for keys that hold many rows, which keeps working when the
skew is too large for one task even after AQE splits the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.sources.storage import checkpointed

# Rows of one key that a single join task takes.
ROWS_PER_SALT = 1_000_000
# Hot keys up to this number are broadcast (two numbers or a short text each).
BROADCAST_KEYS = 500_000


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach ``cols`` of ``dim`` to each ``fact`` row on ``fact_key = dim_key``.
    NULL keys never match. Output keeps the fact's key, not the dim's."""
    d = dim.select(F.col(dim_key).alias("_dim_key"), *cols)
    return fact.join(d, fact[fact_key] == d["_dim_key"], how).drop("_dim_key")


def flag_orphans(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                 cols: Sequence[str], flag: str = "is_orphan") -> DataFrame:
    """Left join with a presence marker: ``flag`` is true exactly for fact rows
    without a match, even when a matched dimension row has NULL attributes."""
    d = dim.select(F.col(dim_key).alias("_dim_key"), *cols, F.lit(True).alias("_matched"))
    joined = fact.join(d, fact[fact_key] == d["_dim_key"], "left")
    return joined.withColumn(flag, F.col("_matched").isNull()).drop("_dim_key", "_matched")


def full_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              out_key: str) -> DataFrame:
    """Full outer join keeping unmatched rows of both sides; ``out_key`` is the
    left key, or the right key where there is no left row.

    Written as a left join plus the right rows whose key never occurs on the
    left (an anti join against the distinct left keys). The result equals a
    full outer join, but AQE can split a hot left key in the left join, which
    it cannot do for a full outer join.
    """
    r = right.withColumnRenamed(right_key, "_right_key")
    matched = left.join(r, left[left_key] == r["_right_key"], "left")
    left_keys = left.select(F.col(left_key).alias("_lkey")).where(F.col("_lkey").isNotNull()).distinct()
    unmatched = r.join(left_keys, r["_right_key"] == left_keys["_lkey"], "left_anti")
    rest_left = [c for c in left.columns if c != left_key]
    rest_right = [c for c in r.columns if c != "_right_key"]
    first = matched.select(F.col(left_key).alias(out_key), *rest_left, *rest_right)
    second = unmatched.select(F.col("_right_key").alias(out_key),
                              *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in rest_left],
                              *rest_right)
    return first.unionByName(second)


def copartitioned_join(left: DataFrame, right: DataFrame, on: str, n: int,
                       how: str = "inner") -> DataFrame:
    """Hash-distribute both sides by ``on`` into ``n`` partitions, then join.
    The join reuses that distribution, so no further exchange is planned."""
    return left.repartition(n, on).join(right.repartition(n, on), on, how)


def hot_keys(df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Keys with more than ``rows_per_salt`` rows in ``df``, counted exactly, and
    the number of parts (``_salts``) that brings each part down to that size.
    NULL is no key."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > rows_per_salt).select(
        "_hot", F.ceil(F.col("_n") / F.lit(rows_per_salt)).cast("long").alias("_salts"))


def skew_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Inner equi-join that spreads hot keys of ``left`` over several tasks.

    A key with more than ``rows_per_salt`` rows is cut into parts of about that
    size: its ``left`` rows are dealt over the parts, its ``right`` rows are
    copied to each. Other keys have one part and join as usual.
    """
    hot = checkpointed(hot_keys(left, left_key, rows_per_salt))
    # Beyond the bound the planner joins the hot keys like any other table.
    if hot.count() <= BROADCAST_KEYS:
        hot = F.broadcast(hot)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    row_hash = F.xxhash64(F.monotonically_increasing_id(), *[F.col(c) for c in left.columns])
    dealt = (left.withColumn("_row", row_hash).join(hot, F.col(left_key) == F.col("_hot"), "left")
                 .select(*left.columns, F.pmod("_row", salts).alias("_salt")))
    copied = (right.join(hot, F.col(right_key) == F.col("_hot"), "left")
                   .select(*right.columns, F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)).alias("_part")))
    cond = (dealt[left_key] == copied[right_key]) & (dealt["_salt"] == copied["_part"])
    return dealt.join(copied, cond, "inner").drop("_salt", "_part")
