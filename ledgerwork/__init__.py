"""ledgerwork: a PySpark warehouse and reporting library for retail-banking extracts.

Raw extracts (customers, accounts, branches, channels, holidays, transactions,
fraud labels, churn records and a loosely typed second transaction feed) are
loaded into typed, deduplicated warehouse tables, checked, published
atomically and reported on with built-in DataFrame operations.

Layout:

* ``sources``    reading extracts (Parquet or CSV), table specs, CSV and JDBC sinks
* ``functions``  column expressions: business rules, calendar parts, exact rounding
* ``operators``  reusable DataFrame operators: dedup, constraints, skew-safe windows,
                 connected components, joins with size-checked broadcasts
* ``plans``      the loads, reports, checks, builders and models themselves
* ``streaming``  Structured Streaming versions of the ingest and alert jobs
* ``jobs``       one entry point per job, taking (spark, source folder)
"""

__version__ = "0.1.0"
