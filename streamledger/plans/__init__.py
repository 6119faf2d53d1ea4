"""The jobs: each a function from DataFrames to a DataFrame, plus a runner that
reads a folder of tables (``<name>.parquet``) and, for jobs that publish, writes."""
