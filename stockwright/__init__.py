"""stockwright: inventory and replenishment analytics as Spark DataFrame jobs.

The package turns the tables of a stores operation (suppliers, resources,
usage history, the order book, the holiday calendar and the change and audit
trail) into stock forecasts, reorder decisions, stock ledgers, calendar
policy verdicts and audit reports.  Every operator is a function from
DataFrames to DataFrames that Spark plans and runs on its executors.

Layout:

* ``sources``   typed scans of the store tables and idempotent sinks
* ``functions`` column helpers: exact decimal arithmetic, time and calendar
* ``operators`` the operators themselves, pure DataFrame transformations
* ``plans``     jobs that read a store directory, run operators and write
* ``streaming`` Structured Streaming versions of the ingest, gate and monitor
"""

DEFAULT_AS_OF = "2026-01-01 00:00:00"
