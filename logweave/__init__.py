"""logweave: web access-log analytics on Spark.

Validates and types JSON access-log records, reports page views per visitor,
per event-time window and per page, locates addresses in an IP range table,
sessionises visitors, keeps reports right under repeated and late file
loads, processes the same events as a message stream, and generates
repeatable synthetic logs of any size.  Every job is a DataFrame plan;
see ``logweave.plans`` for the end-to-end jobs.
"""

__version__ = "0.1.0"
