"""DataFrame operators: dedup, quality checks, joins, aggregates, ordered
windows, merges and type 2 history, layout jobs and user functions."""
