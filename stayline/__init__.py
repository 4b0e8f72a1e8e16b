"""Engagement, retention and churn analytics on Spark.

The package turns episodic viewing logs, game-store play logs and content
catalogs into retention curves, cohort tables, engagement tiers, distribution
profiles and model-ready features, and it trains, scores, evaluates and
explains continuation and churn classifiers with Spark MLlib.

Layout:

* ``sources``   -- declared schemas, readers for the raw tables and sinks.
* ``functions`` -- column expressions shared by the operators (lenient number
  parsing, keyed hashing, binning, the baseline continuation curve).
* ``operators`` -- DataFrame-to-DataFrame building blocks; they compose with
  ``DataFrame.transform`` and never collect event-sized data.
* ``plans``     -- the jobs: each takes ``(spark, tables_dir)`` plus optional
  parameters, reads the raw tables and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
