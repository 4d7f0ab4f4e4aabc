"""accesslens: web access-log analytics on Spark.

The package turns Apache access logs and a bulletin board's listing pages
into traffic reports: who reads which posts, from which country, and how
much of the traffic comes from search crawlers and hostile bots.

Layout:

- ``sources``: readers and writers for log lines, event stores, the post
  catalogue and published reports.
- ``functions``: Column-expression builders (log-line grammar, time text,
  IPv4 numbers, user-agent rules, HTML text). They never leave the JVM.
- ``operators``: ``DataFrame -> DataFrame`` transforms, one concern each.
- ``plans``: the weekly jobs, and one entry point per named query that
  takes ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming ingest and live counters.
"""

__version__ = "0.1.0"
