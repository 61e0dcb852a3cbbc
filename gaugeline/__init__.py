"""gaugeline: a Spark-native catalog and incremental loader for environmental sensor time series.

The library builds one flat series catalog from ODM2 and ODM1 observation databases and
externally described gauge lists, derives stable store identifiers and access URLs, extracts
sites, series and values from WaterML documents, and loads cleaned observations incrementally
into an append-only points store, in batch or with Structured Streaming.

Every operator is a function from DataFrames to DataFrames over all series at once.
"""

__all__ = ["schemas", "session"]
