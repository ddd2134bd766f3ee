"""Predefined batch jobs.

Every job takes a SparkSession and a directory of input tables, and returns its report as a DataFrame. Jobs that also
write tables take an ``output_dir`` or a ``state_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Use ``JobState(spark, folder).read(name)`` to read those tables.

A ``.sql`` file next to a job contains the equivalent DuckDB query for the job's default parameters.
"""
