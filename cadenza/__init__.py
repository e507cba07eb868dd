"""cadenza: a PySpark analytics engine for a music-release catalogue.

Raw API responses land in a ``responses`` table. Jobs in this package parse
them into typed album, track and audio-feature tables, load those tables in
full or incrementally (insert, overwrite or upsert), profile their quality and
build ranking and analysis reports, using only DataFrame, Spark SQL and
Structured Streaming primitives.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
