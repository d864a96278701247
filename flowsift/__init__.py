"""flowsift: network-flow forensics on Spark.

Ingest raw flow captures into a date-partitioned, payload-encrypted Parquet
archive; search it by day, address, port or a maintained watchlist; and report
on hourly SMB/RDP connection patterns, port scanning, infection spread and
damaged input.  Everything is a DataFrame-to-DataFrame function built from
Spark's own expressions, so Catalyst plans and distributes the work.

Layout:

* ``functions``  column expressions (line splitting, time parsing, payloads, states)
* ``sources``    readers for the deployment's tables and for what this package writes
* ``operators``  DataFrame transformations (records, filters, joins, aggregates, graphs)
* ``sinks``      archive, staging, quarantine and export writers
* ``plans``      end-to-end jobs, one per named job, taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of ingest and monitoring
"""

__version__ = "0.1.0"
