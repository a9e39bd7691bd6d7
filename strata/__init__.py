"""strata: incremental bronze, silver and gold pipelines on Spark.

Landing CSV and JSON-lines feeds are appended to bronze tables with Structured
Streaming, cleaned and deduplicated into silver dimensions (kept current by
keyed upsert) and a labelled silver fact table, then joined into a
denormalised gold table that can be published as a snapshot.

Every transform is a DataFrame-to-DataFrame function that works on batch and
streaming DataFrames alike; the I/O around them is thin.
"""

__version__ = "0.1.0"
