"""Reconcile wholesalers' stock sheets with shops' product catalogs on Spark.

A *feed* is one shop's pair of inputs: a stock sheet and a catalog. Every table has a ``feed_id``
column, and every job processes all feeds in a single Spark plan.
"""

__version__ = "0.1.0"
