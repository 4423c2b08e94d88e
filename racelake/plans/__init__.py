"""Ready-to-run queries, each of which loads tables from a data directory and applies the operators and jobs.

Every query is called as ``query(spark, data_dir)`` and returns a DataFrame. Queries that write output
also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
