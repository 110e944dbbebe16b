"""salescope: sales, pricing and promotion analytics on Spark.

The package lands order, line, buyer and product tables, checks and cleans
them, builds an enriched sales table and a star schema, and answers the
business questions a sales team asks of them (revenue trends, promotion
effect, product and buyer rankings, anomalies, dashboard measures).

Layout:

* ``sources``   - declared input schemas, readers, landing, text ingest, CSV export
* ``functions`` - column expressions: pricing, exact decimal rounding, calendar, parsing
* ``operators`` - reusable DataFrame operators: dedup, ranking, versioned tables
* ``plans``     - the jobs, one function per query, taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
