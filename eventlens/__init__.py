"""eventlens: event analytics on Spark DataFrames and Structured Streaming.

The package is a library of ``DataFrame -> DataFrame`` operators (trending
items and URLs, page views and unique visitors, marketing and ad-click counts,
fraud and failed-login detection, order timeouts, payment reconciliation,
sensor alerts, versioned cell tables, a social feed, message-log jobs) plus
ready-made jobs in :mod:`eventlens.plans` that read Parquet tables and run
those operators end to end.

Layout:

* :mod:`eventlens.sources`   -- table loading, raw-line ingestion with quarantine,
  message-log and JDBC connectors.
* :mod:`eventlens.functions` -- column expressions shared by the operators.
* :mod:`eventlens.operators` -- the batch operators.
* :mod:`eventlens.streaming` -- the same jobs as restartable Structured Streaming queries.
* :mod:`eventlens.plans`     -- jobs of ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
