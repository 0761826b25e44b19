"""perkflow: change-data-capture feeds of payments, users and campaigns to rewards, on Spark.

Packages: ``sources`` (feed readers), ``functions`` (column functions for
decoding, encoding and keys), ``operators`` (DataFrame operators), ``plans``
(batch and incremental jobs) and ``streaming`` (Structured Streaming jobs).
"""
