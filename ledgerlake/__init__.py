"""ledgerlake: a Spark-native sales pipeline.

A stream of JSON sale messages is decoded once, then feeds three products:

* a history store holding one merged document per transaction,
* an alert store of high-value purchases that expire 24 hours after their
  last write,
* a revenue-per-category summary table that is refreshed from the history.

Every operator is a ``DataFrame -> DataFrame`` function, shared by batch jobs
and Structured Streaming jobs; the named analytics in :mod:`ledgerlake.plans`
compose them over the stored tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
