"""Restartable Structured Streaming jobs over appended log files.

Every job takes its input, output and checkpoint folders. Results that change
(counts, balances, users) are published per micro-batch as absolute values into
``<output>/updates/batch_id=<n>``, overwritten as a whole when a batch is
retried, so a failure between the write and the checkpoint commit never counts
anything twice. The current table is the latest update per key
(``sinks.read_table``). Append-only outputs use Spark's file sink, which is
exactly-once through its own commit log.
"""
