"""Structured Streaming jobs: file and rate sources, stateless transforms,
running counts, stream-static joins and checkpointed table sinks."""

from goldleaf.streaming.jobs import (
    derive,
    enrich_static,
    file_stream,
    rate_stream,
    run_until_caught_up,
    running_count,
    to_memory,
    to_replaced_table,
    to_table,
)

__all__ = [
    "derive", "enrich_static", "file_stream", "rate_stream", "run_until_caught_up",
    "running_count", "to_memory", "to_replaced_table", "to_table",
]
