"""epiframe: Spark analytics for daily epidemic panels.

The library reads daily tables of cases, deaths and vaccinations by location
and computes fatality and infection rates, rankings, global and continental
totals, running vaccination coverage, data-quality reports and streaming
updates, all as Spark DataFrame and Spark SQL jobs.

Layout:

* ``epiframe.functions``  column expressions (count text, percentages, names)
* ``epiframe.sources``    declared schemas, readers, catalog tables, snapshots, views, exports
* ``epiframe.operators``  reusable relational building blocks (filters, skew-safe running
  totals, latest-row and top-k selection, newest-wins merges, calendars)
* ``epiframe.plans``      the analyses and reports, one function per result
* ``epiframe.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
