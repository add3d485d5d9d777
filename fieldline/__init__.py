"""fieldline: field-sales and survey analytics on Spark.

The library turns raw form submissions (orders, visits, returns, shelf audits,
targets), store and staff master data and call-centre exports into cleaned fact
tables and reports. Every report is a composition of DataFrame transformations
built from Spark's own functions, so the same code runs on a laptop and on a
cluster.

Layout:

- ``sources``: declared table schemas, readers and file writers.
- ``functions``: Column expressions (text, numbers, calendar, call fields).
- ``operators``: reusable DataFrame -> DataFrame steps (filters, joins, windows,
  aggregates, data-quality rules, graph components).
- ``plans``: the reports and batch jobs, one module per subject.
- ``streaming``: incremental forms of the ingest and daily-sales jobs.
"""
