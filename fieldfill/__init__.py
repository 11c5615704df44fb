"""Filling categorical fields of business tables from their history, on Spark.

The library profiles tables to find predictive keys, fits ordered cascades
of most-frequent-value lookups, fills fields by joining rows to the fitted
lookups, and reports accuracy, coverage, drift and the effect of tuning.
"""

__version__ = "0.1.0"
