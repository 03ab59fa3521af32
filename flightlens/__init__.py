"""flightlens: airport flight-movement analytics on Apache Spark.

The package turns landed flight-provider pages and stored record versions
into an archive of latest versions, arrival and departure boards, delay
history, route tables with coordinates, traffic counts and feed
reconciliation.  Everything is a DataFrame -> DataFrame or Column -> Column
function, so Catalyst plans the work and it runs on any cluster size.

Subpackages:

* ``functions``  -- column expressions (time parsing, fallbacks, labels).
* ``operators``  -- DataFrame operators (latest versions, boards, routes...).
* ``sources``    -- readers and writers (tables, pages, archive, exports).
* ``streaming``  -- Structured Streaming jobs over landed pages.
* ``plans``      -- ready-made jobs that read a data folder and return a result.
"""

__version__ = "0.1.0"
