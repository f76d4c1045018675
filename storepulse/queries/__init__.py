"""One entry point per analysis, ``query(spark, data_dir)``, where ``data_dir`` contains ``<log name>.parquet``.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir`` and return that
output. Streaming jobs replay the stored log without treating any row as late.

Each ``*_SQL`` constant is the DuckDB reference SQL for the query next to it. The tests compare their results.
"""
