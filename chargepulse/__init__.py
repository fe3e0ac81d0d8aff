"""chargepulse: Spark jobs for account top-up (recharge) notification logs.

The package turns captured topic messages or landed log files into validated
order facts and the KPI tables built on them: per-request-key overview totals,
hourly volume, failures per province and hour, the busiest provinces and
hourly revenue, plus data-quality, offset-tracking and analytic reports.

Layout:

* ``functions``  column expressions (JSON decoding, compact timestamps, measures)
* ``sources``    readers for message captures, log lines, commits and the province list
* ``operators``  DataFrame -> DataFrame steps: validation, facts, KPIs, reports
* ``sinks``      replay-safe writers: batch tables, keyed tables, key-value totals, JDBC
* ``streaming``  Structured Streaming jobs built from the same operators
* ``plans``      runnable jobs taking ``(spark, data_dir)``
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
