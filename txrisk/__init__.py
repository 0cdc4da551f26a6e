"""Transaction-risk analytics on Spark.

Loads raw card-payment batches into a validated, date-partitioned star schema, reports fraud
rates and money at risk, trains and applies a class-weighted boosted-tree classifier with
isolation-forest and local-outlier-factor detectors, chooses decision thresholds by monetary
cost, and ranks transactions by expected loss into an investigation queue.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL and MLlib; the jobs
in :mod:`txrisk.plans` compose them over input folders of Parquet tables.
"""

__version__ = "0.1.0"
