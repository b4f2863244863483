"""orderlens: product analytics for food-delivery order data on Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` operators grouped by
question family (data quality, user activity, funnel, retention, revenue,
delivery operations, experiments), plus readers and writers for the service's
tables, export-line ingestion with quarantine, an order-version merge, report
writers that resume after a stop, and Structured Streaming jobs that keep the
headline numbers current as rows arrive.
"""

__version__ = "0.2.0"
