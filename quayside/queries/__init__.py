"""Built-in queries. Each takes a SparkSession and the directory of a Parquet extract and returns a DataFrame.

Queries that write data also take ``lake_dir``. If it is omitted, they use a new lake in the shared scratch
directory. The ``.sql`` file next to each query holds the equivalent DuckDB SQL used by the tests.
"""
