"""tripwright: a Spark-native trip analytics toolkit.

The package loads raw taxi trip files, lookups, event topics and paged web
feeds into tables, builds a cleaned star schema with a monthly revenue mart and
data-quality checks, computes windowed and session statistics over event
streams, and indexes documents for retrieval.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming so that the same code runs on a
laptop and on a large cluster.

Sub-packages:

* ``sources``   -- readers and writers (Parquet, CSV, JSON, JDBC, paged feeds).
* ``functions`` -- reusable ``Column`` expressions (hashes, casts, durations).
* ``operators`` -- generic relational building blocks (dedup, merges, checks).
* ``plans``     -- the warehouse models, reports and loading jobs.
* ``streaming`` -- event encoding/decoding and Structured Streaming jobs.
"""

__all__ = ["session"]
