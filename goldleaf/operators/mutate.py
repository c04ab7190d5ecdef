"""Update, merge and type 2 history as DataFrame jobs.

Each function returns the table's next state; ``TableStore.replace``
publishes it. Parquet tables have no row-level ``UPDATE`` or ``MERGE``, so a
change is a rewrite: it reads the old state, computes the new one and writes
a new version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators.ordered import join_back, previous_value
from goldleaf.sources.storage import checkpointed

CURRENT = "current_flag"
START = "start_ts"
END = "end_ts"


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE cond``: every assignment is evaluated
    against the old row; a false or NULL condition leaves the row alone."""
    out = []
    for c in df.columns:
        if c in assignments:
            new = assignments[c].cast(df.schema[c].dataType)
            out.append(F.when(cond, new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def latest_change(changes: DataFrame, key: str, changed_at: str, value: str) -> DataFrame:
    """One change per key: the latest by ``changed_at``, ties to the larger
    ``value`` (NULL lowest). A partial aggregate, so hot keys reduce early."""
    best = changes.groupBy(key).agg(
        F.max(F.struct(F.col(changed_at).alias("t"), F.col(value).alias("v"))).alias("_best"))
    return best.select(key, F.col("_best.v").alias(value))


def assert_unique(df: DataFrame, key: str, what: str = "merge source") -> None:
    """Raise when ``key`` repeats, as a merge would match one target row twice."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} has more than one row for {key} = {dup[0][0]!r}")


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    check_unique: bool = True,
) -> DataFrame:
    """``MERGE INTO target USING source ON key``: matched target rows take the
    ``update`` assignments (source columns are read as ``src.<name>``);
    unmatched source rows are inserted with the ``insert`` assignments, other
    columns NULL. Target rows without a match stay unchanged. NULL keys never
    match. Every target row sharing a key is updated.

    Built from a left join (target side) and a left anti join (source side)
    rather than one full outer join, so AQE can split a hot target key.
    """
    if check_unique:
        assert_unique(source, key)
    src = source.select(*[F.col(c).alias(f"src.{c}") for c in source.columns],
                        F.lit(True).alias("_src_present"))
    src_key = f"src.{key}"
    matched = target.join(src, target[key] == src[f"`{src_key}`"], "left")
    present = F.col("_src_present").isNotNull()
    cols = []
    for c in target.columns:
        if c in update:
            new = update[c].cast(target.schema[c].dataType)
            cols.append(F.when(present, new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    kept = matched.select(*cols)
    target_keys = target.select(F.col(key).alias("_tkey")).where(F.col("_tkey").isNotNull()).distinct()
    fresh = src.join(target_keys, src[f"`{src_key}`"] == target_keys["_tkey"], "left_anti")
    inserted = fresh.select(*[
        (insert[c].cast(target.schema[c].dataType) if c in insert
         else F.lit(None).cast(target.schema[c].dataType)).alias(c)
        for c in target.columns
    ])
    return kept.unionByName(inserted)


def src(name: str) -> Column:
    """Reference a source column inside ``merge_upsert`` assignments."""
    return F.col(f"`src.{name}`")


def upsert_totals(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Replace-not-add upsert of per-key totals: keys in ``new`` take its row,
    keys only in ``old`` keep theirs. NULL keys match each other."""
    new_keys = new.select(F.col(key).alias("_new_key"))
    kept = old.join(new_keys, F.col(key).eqNullSafe(F.col("_new_key")), "left_anti")
    return new.unionByName(kept)


def scd2(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    tracked: str,
    attributes: Sequence[str],
    as_of,
    reopen: bool = True,
) -> DataFrame:
    """One type 2 step at ``as_of``.

    ``source`` holds at most one row per key. A current dimension row whose
    key has a source row with a different ``tracked`` value (both non-NULL) is
    closed (``end_ts = as_of``, ``current_flag = false``). A new current row
    (source attributes, ``start_ts = as_of``) opens for every source key that
    has no current row and, with ``reopen=True``, for every key whose current
    row was just closed. All other rows pass through, so running the step
    twice with one ``as_of`` changes nothing.

    ``reopen=False`` is the literal variant that only closes: the changed
    key's new version then appears on the next run.
    """
    ts = F.lit(as_of).cast("timestamp_ntz") if not isinstance(as_of, Column) else as_of
    is_current = F.coalesce(F.col(CURRENT), F.lit(False))
    # A key with several current rows still opens one version: its first row
    # does so if any of them, and so the least or greatest value, differs.
    same_key = Window.partitionBy(key)
    current = dim.filter(is_current).select(
        F.col(key).alias("_old_key"), F.struct(*dim.columns).alias("_old"),
        F.row_number().over(same_key.orderBy(START)).alias("_nth"),
        F.min(tracked).over(same_key).alias("_least"), F.max(tracked).over(same_key).alias("_greatest"))
    incoming = source.select(F.col(key).alias("_new_key"), F.struct(*source.columns).alias("_new"))
    pairs = current.join(incoming, F.col("_old_key") == F.col("_new_key"), "full")
    arrived = F.col(f"_new.{tracked}")
    changed = F.coalesce(F.col(f"_old.{tracked}") != arrived, F.lit(False))
    any_changed = F.coalesce((F.col("_least") != arrived) | (F.col("_greatest") != arrived), F.lit(False))
    closed = F.struct(*[
        (F.when(changed, ts).otherwise(F.col(f"_old.{c}")) if c == END
         else ~changed if c == CURRENT
         else F.col(f"_old.{c}")).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns
    ])
    opened = F.struct(*[_new_version_col(c, key, attributes, ts, dim) for c in dim.columns])
    unseen = F.col("_old").isNull()
    opens = unseen | ((F.col("_nth") == 1) & any_changed) if reopen else unseen
    rows = F.array_compact(F.array(F.when(~unseen, closed), F.when(opens, opened)))
    return dim.filter(~is_current).unionByName(pairs.select(F.inline(rows)))


def _new_version_col(c: str, key: str, attributes: Sequence[str], ts: Column, dim: DataFrame) -> Column:
    dtype = dim.schema[c].dataType
    if c == key or c in attributes:
        return F.col(f"_new.{c}").cast(dtype).alias(c)
    if c == START:
        return ts.cast(dtype).alias(c)
    if c == CURRENT:
        return F.lit(True).alias(c)
    return F.lit(None).cast(dtype).alias(c)


def latest_capture(captures: DataFrame, key: str, captured_at: str, tie_break: Sequence[str]) -> DataFrame:
    """Per key, the capture with the greatest ``captured_at``; ties go to the
    greatest ``tie_break`` values in order (NULL lowest)."""
    packed = F.struct(F.col(captured_at), *[F.col(c) for c in tie_break],
                      F.struct(*[F.col(c) for c in captures.columns]).alias("_row"))
    best = captures.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in captures.columns])


def scd2_replay(
    dim: DataFrame,
    captures: DataFrame,
    key: str,
    tracked: str,
    attributes: Sequence[str],
    captured_at: str,
    tie_break: Sequence[str],
) -> DataFrame:
    """The dimension after applying ``scd2`` once per distinct capture time,
    in time order, with ``as_of`` = that time and that time's captures as the
    source (exact repeats once; differing captures of a key at one time
    resolved by the greatest ``tie_break`` values).

    Instead of one merge per capture time (a driver loop as long as the
    number of distinct times), this evaluates the whole sequence in one pass.
    Per key, the current ``tracked`` value before a capture is the last
    non-NULL captured value so far (or the dimension's current value), so a
    capture opens a version exactly when its value is non-NULL and differs from
    that; a key without a current row opens one at its first capture; a current
    row with a NULL value never closes. Each opened version ends where the key's
    next version starts. Neighbouring captures are found by ranges of time, so
    a key with very many captures is spread over tasks. Assumes at most one
    current row per key, which the type 2 step keeps.
    """
    ts_type = dim.schema[START].dataType
    per_time = (captures.groupBy(key, captured_at)
                .agg(F.max(F.struct(*[F.col(c) for c in tie_break],
                                    *[F.col(a).alias(f"_a_{a}") for a in attributes])).alias("_p")))
    events = checkpointed(per_time.select(key, F.col(captured_at).cast(ts_type).alias("_t"),
                                          *[F.col(f"_p._a_{a}").alias(a) for a in attributes]))
    current = dim.filter(F.col(CURRENT)).select(key, F.col(tracked).alias("_base"), F.lit(True).alias("_has_current"))
    first = events.groupBy(key).agg(F.min(F.struct("_t", tracked)).alias("_first"))
    # A NULL value opens a version only as a new key's first capture.
    valued = previous_value(events.filter(F.col(tracked).isNotNull()), ["_t"], tracked, "_prev", partition=[key])
    ev = valued.unionByName(events.filter(F.col(tracked).isNull()), allowMissingColumns=True)
    ev = join_back(join_back(ev, first, [key]), current, [key])
    existing = F.col("_has_current").isNotNull()
    base = F.when(existing, F.col("_base")).otherwise(F.col(f"_first.{tracked}"))
    ref = F.when(existing, F.coalesce("_prev", "_base")).otherwise(F.col("_prev"))
    opens = ((~existing & (F.col("_t") == F.col("_first._t")))
             | (base.isNotNull() & F.col(tracked).isNotNull() & (F.col(tracked) != ref)))
    opened = checkpointed(ev.filter(opens).select(events.columns))
    versions = previous_value(opened, ["_t"], "_t", "_next", partition=[key], reverse=True)
    new_rows = versions.select(*[
        (F.col("_t") if c == START else F.col("_next") if c == END
         else F.col("_next").isNull() if c == CURRENT
         else F.col(c)).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns
    ])
    first_open = opened.groupBy(key).agg(F.min("_t").alias("_close_at"))
    old = dim.join(first_open.withColumnRenamed(key, "_okey"), dim[key] == F.col("_okey"), "left")
    closes = F.col(CURRENT) & F.col("_close_at").isNotNull()
    kept = old.select(*[
        (F.when(closes, F.col("_close_at")).otherwise(F.col(END)) if c == END
         else F.when(closes, F.lit(False)).otherwise(F.col(CURRENT)) if c == CURRENT
         else F.col(c)).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns
    ])
    return kept.unionByName(new_rows)
