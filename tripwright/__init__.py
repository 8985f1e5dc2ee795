"""Taxi trip analytics on Spark.

Daily vendor revenue, zone activity and ML extracts from monthly trip files,
CSV ingestion with quarantine, data-quality reports, and a trip-duration model
that is trained, evaluated, registered and used for batch scoring, all as
DataFrame and MLlib jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
