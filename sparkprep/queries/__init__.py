"""Ready-to-run jobs over a folder of the store's Parquet tables.

Every public function takes ``(spark, folder)`` and returns its result as a
DataFrame; ``folder`` holds ``audiobooks``, ``purchases``, ``purchase_dump``,
``daily_rates``, ``rate_payloads`` and ``value_fixes`` as
``<name>.parquet``.  Jobs that must write files or tables do so in a fresh
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``).

Where a job's result can be stated in SQL, a module constant ending in
``_SQL`` holds that statement over the same tables (DuckDB dialect); the tests
compare the job with it.
"""
