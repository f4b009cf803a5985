"""Jobs built from the operators, with one subpackage per domain.

In each, ``queries`` contains functions that take ``(spark, data_dir)``, run a job on a directory of Parquet
tables and write any output files to the shared directory; ``steps`` does the same for individual operators.
The ``sql`` directories contain equivalent DuckDB queries that the tests use as a reference.
"""
