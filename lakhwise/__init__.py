"""lakhwise: used-vehicle valuation analytics on Spark.

The package turns a feed of priced listings into profiled, cleaned and explained
price estimates. Every stage is a function from DataFrames to DataFrames, so the
same code runs on a laptop session and on a cluster reading a very large feed:

* ``sources``   -- declared-schema readers and writers (parquet, CSV, request records)
* ``functions`` -- column expressions (statistics, split hashing, price formatting)
* ``operators`` -- table operators (dedup, profiling, checks, statistics, features,
  models, evaluation, selection, explanation, scoring)
* ``plans``     -- the named jobs, each taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the scoring and monitoring jobs
"""

__version__ = "0.1.0"
