"""Hospital visit analytics on Apache Spark.

Ingest nested clinical JSON messages into a date-partitioned visit table, in
batch or with Structured Streaming, and compute date-range reports on it.
"""

__version__ = "0.1.0"
