"""Ready-to-run jobs: each reads the feed tables under one folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``feed_lines``,
``feed_files`` and ``txn_types`` as Parquet. Jobs that write (landing, loads,
archives, streams) write below the session's shared checkpoint folder, in a fresh
folder per run. Next to most jobs sits the SQL that states its result over the same
tables, which the tests run in DuckDB as an independent check.
"""
