"""tillroll: retail customer analytics on Spark.

From a table of raw invoice lines the package cleans and profiles sales, scores
customers on recency, frequency and monetary value (RFM), segments them by rules
and by k-means, trains and applies a churn classifier, and reports on cohorts,
revenue concentration, products, countries and trends over time.

Every operator is a function from Spark DataFrames to a DataFrame, written with
the DataFrame API and MLlib so that Catalyst plans the work and the same code
runs on a laptop or a cluster.

Layout:

- ``sources``: readers and writers (Parquet tables, delivered CSV files, CSV export).
- ``functions``: column expressions (rounding, calendar, segments, risk bands).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, ordering,
  quantiles, RFM, cohorts, statistics, clustering, metrics, oversampling, churn).
- ``plans``: named jobs over a folder of tables, each ``(spark, tables_dir)``.
- ``streaming``: incremental jobs over arriving invoice lines.
"""

__version__ = "0.1.0"
