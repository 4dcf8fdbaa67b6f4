"""visitstar: a PySpark engine for website visit data.

Nested JSON visits (one document per line or message) are validated, split
into a star schema of sessions, page views, cart additions and purchases,
and reported on.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code serves batch
jobs and Structured Streaming.
"""

__version__ = "0.1.0"
