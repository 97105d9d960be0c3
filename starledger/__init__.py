"""starledger: sales and order analytics on star and snowflake schemas, built on Spark.

The package is organised as:

* ``sources``    declared schemas, readers and table writers
* ``functions``  exact column expressions (rounded ratios, calendar years)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the named analyses, loads, audits and report runs
* ``streaming``  Structured Streaming jobs over arriving order lines
* ``jobs``       one ``(spark, source_dir) -> DataFrame`` function per named query
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
