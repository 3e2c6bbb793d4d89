"""freightlens: air-freight yield analytics as Spark DataFrame jobs.

The package turns raw waybills, flight schedules, forwarder and commodity
dimensions, scraped competitor rates, quote requests and handling-rule
documents into silver and gold tables, commercial reports, and set-based
quotes for whole inboxes of requests.

Sub-packages:

* ``sources``    declared schemas, raw-table loading, table writers
* ``functions``  reusable column expressions (lanes, anchors, rounding, text)
* ``operators``  DataFrame -> DataFrame operators (silver, gold, quoting, ...)
* ``plans``      runnable jobs that read a folder of tables and return results
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
