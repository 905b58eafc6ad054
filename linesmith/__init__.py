"""linesmith: deduplicate, enrich, move and count delimited text records with Spark.

The package is organised by role:

* ``functions`` - column expressions (line cleaning, Java-compatible splitting,
  tokenizing, UTF-8 repair, record codecs, URL encoding).
* ``sources`` / ``sinks`` - text files, gzip globs, topics and tables.
* ``operators`` - DataFrame -> DataFrame building blocks (parsing, dedup,
  anti joins, enrichment, sketches, topic analytics).
* ``plans`` - table-level batch jobs and reports, each callable as
  ``job(spark, tables_dir, ...)``.
* ``streaming`` - Structured Streaming jobs (topic enrichment, copies, token
  splitting, running word counts, stream deduplication, file following).
"""

__all__ = ["config", "schemas"]
