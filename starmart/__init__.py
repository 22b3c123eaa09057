"""starmart: dimensional ETL and reporting for animal-shelter outcome feeds on Spark.

The library turns raw outcome exports and daily snapshot pulls into two star
schemas, loads them incrementally, checks their integrity and answers the
reporting questions asked of them. Everything is expressed with DataFrames,
Spark SQL and Structured Streaming so Catalyst plans the work and it scales
out with the cluster.

Layout:

* ``functions``  – column-level cleaning, recoding and calendar helpers.
* ``operators``  – DataFrame-level building blocks: dense keys, star lookups,
  running totals, integrity checks and feed-quality probes.
* ``sources``    – raw feed readers/writers and the warehouse table store.
* ``plans``      – the staged star, the daily star, flat clean and dashboards.
* ``streaming``  – the snapshot stream that keeps the daily star current.
* ``jobs``       – one callable per supported query, taking a table folder.
"""

__version__ = "0.1.0"
