"""starhouse: a Spark-native sales warehouse.

Daily sales extracts (one text line per order line) are validated and staged,
customers and products are kept as type 2 history, statuses and the calendar
are generated, and an order-line fact table is loaded one day at a time.
Everything is a DataFrame job, so the same code runs on a laptop and on a
cluster.

Layout:

* ``functions``  column expressions (date keys, strict text conversion, ...)
* ``operators``  DataFrame -> DataFrame steps (merges, lookups, audits, reports)
* ``sources``    readers and writers (extract zones, warehouse store, layout)
* ``plans``      jobs that read a folder of tables and compose operators
* ``streaming``  Structured Streaming versions of the extract jobs
"""

__version__ = "0.1.0"
