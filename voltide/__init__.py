"""voltide: listed-options chain snapshots to daily factors and feature files, on Spark.

The library is a set of plain functions from DataFrame to DataFrame:

* ``sources``    typed readers for the stored tables, stage CSVs and manifests
* ``functions``  column expressions shared by the operators (cleaning, parsing, encoding)
* ``operators``  the chain, factor, calendar, feature and analytics transformations
* ``plans``      whole jobs that compose operators and write their results
* ``streaming``  Structured Streaming jobs that keep stored tables current

Everything is declared with the DataFrame API so Catalyst can prune columns, push filters
into the Parquet scan and plan partial (map-side) aggregation.
"""

__version__ = "0.1.0"
