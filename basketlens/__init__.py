"""basketlens: retail sales and web clickstream analytics on Apache Spark.

The package is split by role:

* ``sources``   typed table loading, lookup parsing and catalog sinks
* ``functions`` shared column expressions (event codes, exact percentages,
  ordered string aggregation)
* ``operators`` pure DataFrame -> DataFrame analytics; no actions inside
* ``plans``     jobs that read a data folder, run operators and store reports
* ``streaming`` Structured Streaming jobs over the event and sales feeds
"""

__version__ = "0.1.0"
