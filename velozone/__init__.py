"""velozone: zone-level urban mobility analytics on Spark.

The package turns raw taxi, for-hire and bike-share trip records, a zone
boundary file and business-search results into per-zone statistics that show
where travel demand outstrips bike-share coverage.  Every operator is a plain
``DataFrame -> DataFrame`` transform built from Spark SQL expressions, so
Catalyst plans, prunes and pushes down everything; no spatial database or
geometry library is needed.

Sub-packages:

* ``sources``   - readers for trip tables, raw CSV text, archives, zones and business hits
* ``functions`` - column expressions (months, projections, distances, CSV fields)
* ``operators`` - visits, geometry, spatial joins, statistics, reports, quality checks,
  approximations, graphs and models
* ``sinks``     - table replacement, read-back and merge helpers
* ``plans``     - the batch jobs (trip reduction, zone statistics, full refresh) and a
  catalog of every named query taking ``(spark, tables_dir)``
* ``streaming`` - incremental versions of the visit counts over arriving files
"""

__version__ = "0.1.0"
