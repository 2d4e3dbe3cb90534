"""dimspark: dimensional warehousing on Spark.

Raw song, event, rental, border-visit, bike-share and web-server inputs are
conformed, loaded into star schemas, checked, and queried with OLAP,
clickstream, access-log and text analytics.  Everything is written with
DataFrames and Spark SQL so that Catalyst plans the work and it scales with
the cluster.
"""

__version__ = "0.1.0"
