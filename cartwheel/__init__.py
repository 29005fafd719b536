"""cartwheel: commerce analytics on Spark.

Tolerant ingestion of shop exports (orders, products, bought-together pairs,
cohorts, sectioned web-analytics reports), roll-ups, market-basket mining,
co-purchase graphs, customer analytics, order statistics, per-series time-series
models and small serving queries. Every operator takes DataFrames and returns
DataFrames; the heavy lifting is done by Spark SQL, MLlib and Arrow-batched
pandas code inside Spark tasks.
"""

__all__ = ["session"]
