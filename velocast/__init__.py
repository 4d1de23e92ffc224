"""velocast: Spark-native profiling, alignment, feature building and forecasting
for hourly sensor counts (bicycle counters), their weather and daily covariates.

Every operator is a ``DataFrame -> DataFrame`` function or a ``pyspark.ml``
stage; jobs in :mod:`velocast.plans` and :mod:`velocast.streaming` combine them.
"""

__all__ = ["session", "sources", "functions", "operators", "models", "plans", "streaming"]
