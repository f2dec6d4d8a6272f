"""wayfare: travel-arrival analytics on Spark.

The package turns raw arrival records into a cleaned fact table, joins them
to a star schema of country, travel-mode and visa-purpose dimensions,
compares each arrival's country with a baseline country on happiness and
economy scores, publishes one search document per arrival and answers trend
questions over those documents.

Layout:

- ``schemas``     declared Spark schemas and warehouse table definitions
- ``session``     session construction and shared scratch folders
- ``functions``   column expressions (day numbers, casts, flags, buckets)
- ``sources``     readers and writers (Parquet, delimited text, documents,
                  period-partitioned tables, JDBC, SAS7BDAT)
- ``operators``   DataFrame-to-DataFrame steps (cleaning, star joins,
                  enrichment, trends, analytics, data quality, sketches,
                  learning)
- ``plans``       whole jobs and the named queries built from the steps
- ``streaming``   Structured Streaming versions of the cleaning, publishing,
                  de-duplication and counting jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
