"""Structured Streaming sources, transformations and sinks.

Streams here are incremental versions of the batch jobs: a file stream of
landed files (or Spark's ``rate`` source) flows through the same column
functions as the batch pipeline and lands in a table with a checkpoint. The
checkpoint records which files each batch consumed and, for aggregations,
the state; a restarted query resumes after the last committed batch, so a
stop and restart neither loses nor repeats rows.

``run_until_caught_up`` runs a query with the ``availableNow`` trigger: it
consumes everything present at start (in as many batches as rate limits
require), then stops, which is how scheduled incremental jobs run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from goldleaf.sources.catalog import TableStore


def file_stream(spark: SparkSession, folder: str, schema: StructType | str, glob: str | None = None,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``folder`` with a declared schema (file
    streams never infer one). ``glob`` limits which file names count."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def rate_stream(spark: SparkSession, rows_per_second: int = 5) -> DataFrame:
    """Spark's generated ``(timestamp, value)`` stream with increasing values."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def derive(stream: DataFrame, **exprs: Column) -> DataFrame:
    """Stateless per-row columns; works on streams and batches alike."""
    return stream.withColumns(exprs)


def running_count(stream: DataFrame, keys: Sequence[Column | str] = (), name: str = "count") -> DataFrame:
    """Running row count, overall or per key; the aggregation state lives in
    the checkpoint's state store."""
    grouped = stream.groupBy(*keys)
    return grouped.agg(F.count(F.lit(1)).alias(name))


def enrich_static(stream: DataFrame, dim: DataFrame, cond: Column, cols: Sequence[Column | str]) -> DataFrame:
    """Inner stream-static join: every micro-batch joins against the dimension
    read once as a batch. The dimension is broadcast only when the caller
    marks it (``F.broadcast``) because its size is known to be bounded."""
    return stream.join(dim, cond, "inner").select(*cols)


def run_until_caught_up(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with the ``availableNow`` trigger and wait until it has
    consumed all input present at start and stopped."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return query


def to_memory(stream: DataFrame, name: str, mode: str = "append") -> DataStreamWriter:
    """Writer that keeps the result in an in-memory table queryable by ``name``
    while the stream runs; for small results such as counts and checks."""
    return stream.writeStream.format("memory").queryName(name).outputMode(mode)


def to_table(stream: DataFrame, name: str, checkpoint: str, path: str | None = None) -> Callable[[], StreamingQuery]:
    """Checkpointed append into table ``name``; returns a starter that runs
    the query until caught up. The file sink commits each batch's files in
    its own log, so a restart after a failure never lands a batch twice."""

    def start() -> StreamingQuery:
        writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        if path:
            writer = writer.option("path", path)
        query = writer.trigger(availableNow=True).toTable(name)
        query.awaitTermination()
        return query

    return start


def to_replaced_table(stream: DataFrame, store: TableStore, name: str, checkpoint: str,
                      mode: str = "complete") -> Callable[[], StreamingQuery]:
    """For aggregations: after each batch, publish the full result as the next
    version of ``name`` (copy-on-write), so the table always holds the latest
    complete result and survives restarts from ``checkpoint``."""

    def publish(batch: DataFrame, _epoch: int) -> None:
        store.replace(batch, name)

    def start() -> StreamingQuery:
        writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                  .foreachBatch(publish))
        return run_until_caught_up(writer)

    return start
