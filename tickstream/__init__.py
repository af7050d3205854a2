"""tickstream: market-trade ingest on Spark.

Feed frames (JSON text) are admitted, encoded as bare Avro records for the
trade topic, decoded again on the ingest side, unnested into one row per trade,
normalised and kept in a keyed trade table with one row per
``(symbol, timestamp)``.  Every job is a DataFrame-to-DataFrame function that
works on batch and streaming DataFrames alike; sources and sinks sit at the
edges.
"""

__version__ = "0.1.0"
