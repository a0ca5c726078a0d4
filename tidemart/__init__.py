"""tidemart: a Spark-native warehouse for a real-time web shop.

The package turns an app clickstream and a database change feed into cleaned
detail tables, wide order facts and 10-second summary tables, and answers the
daily dashboard reports from them.  Every operator is a DataFrame function so
the same code runs in batch (backfills, tests) and, where it makes sense, in
Structured Streaming.

Layout:

* ``sources``   - readers with explicit schemas, writers, snapshot publishing
* ``functions`` - column expressions shared by the operators (time, tokens, ...)
* ``operators`` - the data work, one module per layer
* ``plans``     - named queries that wire operators from raw tables to results
* ``streaming`` - the long-running stream forms of the jobs
"""

__all__ = ["session"]
