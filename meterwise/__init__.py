"""meterwise: usage metering and billing reports for a multi-tenant advertising product, on Spark.

Every operator is a function from DataFrames to a DataFrame. The reporting period is a column, so
one job computes a whole backfill: a year of daily reports is one Spark plan, not 365 queries.
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "sinks", "streaming"]
