"""Retail analytics on Spark: from raw CSV exports to a validated dashboard layer.

``functions`` provides column expressions, ``sources`` handles storage I/O, ``operators`` provides DataFrame
transformations, ``streaming`` updates results incrementally, and ``plans`` composes them into jobs
that take a session and a data directory.
"""

__version__ = "0.1.0"
