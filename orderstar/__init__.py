"""orderstar: retail order analytics on Spark.

Validates and cleans raw order, customer and product tables, models them as a
star schema with customer history, builds revenue, customer-value and
product-performance marts, runs declarative quality checks and answers the
dashboard's KPI, trend and top-k queries. Every step is a DataFrame function, so
Catalyst plans the whole chain and the work scales with the cluster.
"""

__version__ = "0.1.0"
