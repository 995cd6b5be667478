"""hostwatch: server-telemetry pipelines on Apache Spark.

The package decodes metric, web-access and alert messages, parses raw
web-server and sensor logs, routes collector events by tag, computes
watermarked sliding averages and tumbling counts, raises threshold alerts
and delivers results to partitioned archives, keyed tables and topics.
Every transform is a ``DataFrame -> DataFrame`` function that works on
batch tables and on streams alike.

Layout:

* ``functions``  column expressions (JSON decoding, strict time parsing,
  guarded casts, tag matching, record stamping).
* ``operators``  DataFrame transforms (decode, windows, alerts, upserts,
  log parsing, routing, quarantine, reports).
* ``sources``    readers for message tables, topics and log files.
* ``sinks``      partitioned archives, the keyed table, topics, console.
* ``plans``      batch jobs over a folder of tables, one per result.
* ``streaming``  the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
