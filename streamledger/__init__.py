"""Keyed event logs and the tables derived from them, as Spark DataFrame jobs.

Logs are DataFrames with key and payload columns plus ``_partition``, ``_offset``
and ``_ts``. Every job here is a plain function from DataFrames to a DataFrame,
so it runs the same on a laptop and on a cluster; the streaming jobs wrap the
same functions in Structured Streaming queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
