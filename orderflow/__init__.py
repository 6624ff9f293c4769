"""Order analytics on Spark.

Loads customer and order documents, cleans and types the raw tables, expands
baskets into priced order lines, builds fact tables, runs data-quality checks
and processes order changes as a stream. Every job is a DataFrame plan: the
work runs on the executors and nothing but small results reaches the driver.

Layout:

- ``functions``: column expressions (text, names, addresses, baskets, JSON types)
- ``sources``: table, landing-folder, JSON and JDBC readers and writers
- ``operators``: DataFrame -> DataFrame transformations
- ``plans``: whole jobs that read a folder of tables and return a result
- ``streaming``: Structured Streaming jobs (landing ingest, change feed)
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
