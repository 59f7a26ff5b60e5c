"""Spark jobs that clean and analyse a city building department's complaint feed.

Modules:

- ``functions``: column expressions (dates, labels, rates) and fixed dimensions
- ``sources``: readers for the feed, the code tables, fetched feed pages, and table sinks
- ``operators``: lookups, typing and cleaning, complaint versions, data quality
- ``plans``: the batch job, dashboard reports, feed ingestion
- ``streaming``: the same work on the feed arriving as a stream
- ``jobs``: one entry point per job, taking a SparkSession and a folder of tables
"""

__version__ = "0.1.0"
