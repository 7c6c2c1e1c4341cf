"""dayload: load daily JSON report payloads into analytics tables with Spark.

The library turns a log of report API responses (one row per request for one
account, report and requested day) into typed tables and keeps them current:

* ``functions``  Column expressions: load windows, JSON kinds, field-label
  naming, strict value readers.
* ``sources``    The payload log with its declared schema and a parallel
  report fetcher built on the Python data source API.
* ``operators``  DataFrame-to-DataFrame steps: latest request per day,
  payload classification, flattening, window delete, keyed merge, audits.
* ``sinks``      Tables that switch versions in one step, and positional append.
* ``plans``      The end-to-end jobs: ticket upsert, rolling and month event
  reloads, backfills and replays.
* ``streaming``  Structured Streaming versions of ingest, stage and reload.
* ``jobs``       Every job and report as a function of (spark, tables_dir).
"""

__version__ = "0.1.0"
