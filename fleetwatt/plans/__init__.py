"""Named queries. Each takes a SparkSession and a directory of fleet tables, and returns a DataFrame.

A named query calls an operator or job with default parameters. Any additional arguments, which
``requests`` parses from strings, override those defaults. Queries that write output use a new scratch
directory and return the data read back from it; call the job directly to write to a persistent location.
Each topic package also contains equivalent DuckDB SQL, which the tests use to verify the query results.
"""
