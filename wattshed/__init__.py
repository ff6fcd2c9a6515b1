"""Wattshed: a layered energy-telemetry warehouse on Apache Spark.

Every job is a function ``job(spark, data_dir, *, options) -> DataFrame`` registered in :mod:`wattshed.jobs`.
The underlying transformations take and return DataFrames and can be used independently.
"""

__version__ = "0.1.0"
