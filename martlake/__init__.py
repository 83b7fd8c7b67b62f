"""martlake: Spark-native jobs for shop, clickstream, order-feed and catalog data.

The package is a set of plain functions from DataFrames to DataFrames:

* ``martlake.functions``  column expressions (strict parsing, money, text casing)
* ``martlake.sources``    declared schemas, table readers and file/table sinks
* ``martlake.operators``  cleaning, sales, clickstream, catalog and analytics operators
* ``martlake.plans``      multi-step batch jobs (ETL, ELT, exports, incremental loads)
* ``martlake.streaming``  Structured Streaming jobs over order events and clicks
* ``martlake.jobs``       one entry point per named query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
