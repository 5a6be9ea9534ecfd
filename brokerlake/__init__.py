"""Brokerage analytics on Spark.

Landed exports of an online brokerage (users, cash transactions, trading
positions, landed CSV files and affiliate JSON pages) are cleaned, typed,
deduplicated and stored, then turned into depositor and profit reports,
affiliate summaries, data-quality checks and customer segments.

Every operator is a plain ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst can push filters and column pruning down to
the Parquet scans and keep the work inside whole-stage code generation.

Layout:

* ``functions``  column expressions (null tokens, money, timestamps, months)
* ``sources``    readers for the exports, landed CSV bodies and JSON pages
* ``operators``  cleaning, aggregates, segments, affiliates, quality checks
* ``sinks``      versioned Parquet tables and single-file CSV output
* ``plans``      jobs that read a data folder and run one report end to end
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
