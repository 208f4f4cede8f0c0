"""sparkprep: collect, profile, cleanse, enrich and load tabular sales data on Spark.

The library is a set of DataFrame-in, DataFrame-out operators plus the jobs
built from them:

* ``sparkprep.functions``  - column expressions that parse dirty text safely.
* ``sparkprep.operators``  - joins, profiles, distributions, cleansing rules.
* ``sparkprep.sources``    - table, CSV, JDBC, HTTP and rate-document readers.
* ``sparkprep.sinks``      - CSV writers and warehouse-table loaders.
* ``sparkprep.plans``      - the enrich, cleanse, report and load jobs.
* ``sparkprep.streaming``  - the same jobs as Structured Streaming queries.
* ``sparkprep.queries``    - ready-to-run jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
