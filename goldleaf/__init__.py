"""goldleaf: bronze → silver → gold order pipelines on Apache Spark.

Packages:

- ``goldleaf.functions``: column expressions for cleansing and labelling.
- ``goldleaf.operators``: DataFrame operators (dedup, quality checks, joins,
  aggregates, order-dependent windows, merges, type 2 history, layout jobs,
  user functions).
- ``goldleaf.sources``: landed-file readers and the copy-on-write table store.
- ``goldleaf.streaming``: Structured Streaming sources, transforms and sinks.
- ``goldleaf.plans``: the order pipeline's jobs, one function per report.
"""

__version__ = "0.1.0"
