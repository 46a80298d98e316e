"""Spark-native analytics for finding which areas talk about which product categories.

The package turns a raw geotagged post feed into clean, profiled post tables,
builds category-labelled documents from a product catalog and its reviews,
prepares and embeds that text, trains and evaluates MLlib classifiers, and
clusters posts by density into polygons scored against the categories.

Every operator is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, joins, aggregations and windows, so Catalyst plans it and the work
scales with the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
