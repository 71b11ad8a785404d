"""Marketplace order-fulfilment analytics on Spark.

Loads raw order, item, review, customer, seller and product tables (from a CSV
export, a document store dump or Parquet), models them as a star schema and
computes reporting marts, ranked reports, data-quality checks and profiles.
Every operator is a plain function over DataFrames built from Spark's own
column expressions, so Catalyst plans it and it runs unchanged on a laptop or
a cluster.
"""

__version__ = "0.1.0"
