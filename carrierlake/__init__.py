"""Subscriber analytics on Spark.

Keeps replicated operational tables of a mobile carrier current from their
change log, applies live business events to them, and models the result into a
customer dimension with churn-risk scores, a churn fact table and monthly
revenue and churn KPIs.  Everything is expressed with DataFrame operations so
Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["session", "specs"]
