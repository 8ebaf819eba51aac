"""Trip analytics on Spark.

Parses raw taxi-trip message records, enriches them with calendar, distance and
speed fields, profiles and aggregates them for dashboards, trains and applies a
trip-duration model, and moves data between files, message topics, relational
databases and search indexes.  Every transform takes and returns a DataFrame and
triggers no action, so the same code serves batch tables and streams.
"""

__version__ = "0.1.0"
