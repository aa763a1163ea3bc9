"""Spark-native processing of a drinks catalogue and its keyed record topics.

The package loads catalogue CSV exports into a typed table, publishes rows as
JSON records on file-backed topics, decodes, routes and totals those records,
joins drink and nutrition streams within a time interval, keeps the latest
merged record per product, and reports on tables and topics.  Every operator
is a DataFrame transformation, so the same code runs on batch tables and on
Structured Streaming inputs.
"""

__version__ = "0.1.0"
