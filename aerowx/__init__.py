"""aerowx: enrich moving-object positions with observations from the nearest fixed site.

The library turns two raw feeds -- weather readings published as topic records and
aircraft snapshots delivered as JSON text lines -- into typed tables, labels every
aircraft position with its nearest station by great-circle distance, and joins each
position with the weather readings of that station's city inside a time band.
Every transform is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code runs on batch tables and on streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
