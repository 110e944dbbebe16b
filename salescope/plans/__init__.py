"""The jobs, grouped by subject; each job is a function of ``(spark, data_dir)``.

* ``enrichment`` - the enriched sales table
* ``analyses``, ``customers``, ``products``, ``timeseries``, ``baskets``,
  ``models``, ``estimates`` - analytics over it
* ``star``, ``reporting`` - the reporting star, aggregate relations, dashboard measures
* ``quality``, ``cleaning`` - checks and cleaning of the raw inputs
* ``changes``, ``incremental`` - change feeds and load-by-load merges
* ``pipeline`` - landing, staging, publishing, extracts and the whole refresh
* ``catalog`` - every job by name
"""
