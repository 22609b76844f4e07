"""Jobs, grouped by domain. A module provides up to four kinds of function for each job:

* a transform from DataFrames to a DataFrame, which contains the logic;
* ``start_*``, which starts the streaming job with the given source, output and checkpoint;
* ``read_*``, which reads the job's current output;
* a query taking ``(spark, data_dir)``, which runs the job to completion over a directory of tables and returns the
  result.

Each domain's ``sql`` directory contains equivalent DuckDB queries, as an independent check of the results.
"""
