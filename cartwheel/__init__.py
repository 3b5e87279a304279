"""cartwheel: shop-event analytics on Spark.

JSON shop events (views, carts, checkouts, payments) are validated, routed to
a dead-letter store when broken, flattened into a Bronze layer, cleaned and
quality-gated into Silver, and aggregated into Gold snapshots and daily marts.
Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so batch jobs and Structured Streaming queries share the same code.

Subpackages:

* ``functions`` - column expressions (JSON validation, time parsing, rates).
* ``operators`` - DataFrame transformations (ingest, clean, metrics, quality,
  dead letters).
* ``sources``   - reading and writing tables, topics and the dead-letter store.
* ``plans``     - the daily jobs and the reports over stored tables.
* ``streaming`` - the continuous, checkpointed versions of the ingest jobs.
* ``session``   - session settings and the shared folder jobs write to.

Every job, report and stream also runs from the command line:
``python -m cartwheel <name> <folder of input tables>``.
"""

__version__ = "0.1.0"
